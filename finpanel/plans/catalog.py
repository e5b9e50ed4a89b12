"""Every batch job by name, for the command line and for tests.

Each value takes (spark, tables_dir) and returns the job's result DataFrame.
"""

from __future__ import annotations

from finpanel.plans import extraction, files, models, statements

JOBS = {
    "statements_to_leaderboard": statements.statements_to_leaderboard_from_tables,
    "unscaled_panel": statements.unscaled_panel_from_tables,
    "latest_snapshot": statements.latest_snapshot_from_tables,
    "company_list": statements.company_list_from_tables,
    "clean_amounts_strict": statements.clean_amounts_strict_from_tables,
    "clean_amounts_lenient": statements.clean_amounts_lenient_from_tables,
    "map_metric_keywords": statements.map_metric_keywords_from_tables,
    "map_metric_exact": statements.map_metric_exact_from_tables,
    "dedupe_first_lines": statements.dedupe_first_lines_from_tables,
    "label_years": statements.label_years_from_tables,
    "company_names": statements.company_names_from_tables,
    "altman_z": statements.altman_z_from_tables,
    "health_score": statements.health_score_from_tables,
    "display_panel": statements.display_panel_from_tables,
    "batch_health_score": statements.batch_health_score_from_tables,
    "trend_arrays": statements.trend_arrays_from_tables,
    "risk_assessment": statements.risk_assessment_from_tables,
    "risk_trends": statements.risk_trends_from_tables,
    "company_indicators": statements.company_indicators_from_tables,
    "cluster_risk": statements.cluster_risk_from_tables,
    "exchange_risk_summary": statements.exchange_risk_summary_from_tables,
    "risk_migration": statements.risk_migration_from_tables,
    "publish_company_scores": statements.publish_company_scores_from_tables,
    "risk_buckets": statements.risk_buckets_from_tables,
    "trend_series": statements.trend_series_from_tables,
    "ratio_series": statements.ratio_series_from_tables,
    "benchmark_comparison": statements.benchmark_comparison_from_tables,
    "growth_series": statements.growth_series_from_tables,
    "radar_profile": statements.radar_profile_from_tables,
    "financial_structure": statements.financial_structure_from_tables,
    "quarantine_statement_lines": statements.quarantine_job_from_tables,
    "company_zscores": models.company_zscores_from_tables,
    "cluster_profiles": models.cluster_profiles_from_tables,
    "classifier_profiles": models.classifier_profiles_from_tables,
    "impute_mean": models.impute_mean_from_tables,
    "impute_median": models.impute_median_from_tables,
    "approx_feature_medians": models.approx_feature_medians_from_tables,
    "cluster_sizes": models.cluster_sizes_from_tables,
    "cluster_statistics": models.cluster_statistics_from_tables,
    "cluster_top_features": models.cluster_top_features_from_tables,
    "pca_projection": models.pca_projection_from_tables,
    "choose_k": models.choose_k_from_tables,
    "silhouette_score": models.silhouette_score_from_tables,
    "segment_companies": models.segment_companies_from_tables,
    "segment_companies_best_k": models.segment_companies_best_k_from_tables,
    "label_companies": models.label_companies_from_tables,
    "class_distribution": models.class_distribution_from_tables,
    "train_test_split": models.train_test_split_from_tables,
    "scale_by_train": models.scale_by_train_from_tables,
    "train_company_type_classifier": models.train_company_type_classifier_from_tables,
    "feature_importance": models.feature_importance_from_tables,
    "predict_company_type": models.predict_company_type_from_tables,
    "model_round_trip": models.model_round_trip_from_tables,
    "clean_dated_statements": models.clean_dated_statements_from_tables,
    "dated_ratios": models.dated_ratios_from_tables,
    "news_stats": models.news_stats_from_tables,
    "build_training_table": models.build_training_table_from_tables,
    "standardize_features": models.standardize_features_from_tables,
    "news_sentiment_by_risk": models.news_sentiment_by_risk_from_tables,
    "train_health_fraud_models": models.train_health_fraud_models_from_tables,
    "classification_report": models.classification_report_from_tables,
    "confusion_matrix": models.confusion_matrix_from_tables,
    "extract_yearly_statements": extraction.extract_yearly_statements_from_tables,
    "extract_key_values": extraction.extract_key_values_from_tables,
    "extract_news_items": extraction.extract_news_items_from_tables,
    "extract_business_profiles": extraction.extract_business_profiles_from_tables,
    "parse_company_listing": extraction.parse_company_listing_from_tables,
    "company_page_urls": extraction.company_page_urls_from_tables,
    "extract_and_merge_statements": extraction.extract_and_merge_statements_from_tables,
    "ingest_company_listing": extraction.ingest_company_listing_from_tables,
    "statement_files_round_trip": files.statement_files_round_trip_from_tables,
    "metric_matrix_round_trip": files.metric_matrix_round_trip_from_tables,
    "assignment_file_round_trip": files.assignment_file_round_trip_from_tables,
    "published_round_trip": files.published_round_trip_from_tables,
    "write_model_results": files.write_model_results_from_tables,
    "company_document": statements.company_document_from_tables,
    "statement_restatements": statements.statement_restatements_from_tables,
    "key_figures": extraction.key_figures_from_tables,
    "risk_explanations": statements.risk_explanations_from_tables,
    "peer_comparison": statements.peer_comparison_from_tables,
    "ratio_anomalies": statements.ratio_anomalies_from_tables,
    "industry_trends": statements.industry_trends_from_tables,
    "check_statement_totals": statements.check_statement_totals_from_tables,
    "track_directory_changes": extraction.track_directory_changes_from_tables,
    "crawl_gaps": extraction.crawl_gaps_from_tables,
    "forecast_risk_levels": models.forecast_risk_levels_from_tables,
    "export_company_scores": files.export_company_scores_from_tables,
    "refresh_health_scores": extraction.refresh_health_scores_from_tables,
    "label_after_scaling": models.label_after_scaling_from_tables,
    "screen_health_fraud": models.screen_health_fraud_from_tables,
    "write_raw_tables": files.write_raw_tables_from_tables,
}
