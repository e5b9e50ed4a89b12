SELECT symbol, cluster FROM cluster_assignments
