"""Company directory: raw listing responses, page URLs and the upserted directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.text import nfc, slugify, unicode_trim

BASE_URL = "https://data.example.com"

# Trade center ids of the listing API and their exchanges; anything else is HOSE.
TRADE_CENTERS = {2: "HNX", 8: "UPCOM"}
DEFAULT_EXCHANGE = "HOSE"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Each response with its parsed body and whether it is usable: a JSON
    object whose Success is the boolean true and whose Data is a list."""
    v = F.try_parse_json(F.col("body"))
    df = responses.select("response_id", "fetched_at", v.alias("_v"))
    success = F.try_variant_get(F.col("_v"), "$.Success", "variant")
    data = F.try_variant_get(F.col("_v"), "$.Data", "variant")
    ok = (
        F.col("_v").isNotNull()
        & _kind(F.col("_v")).startswith("OBJECT")
        & (F.coalesce(_kind(success), F.lit("")) == "BOOLEAN")
        & F.coalesce(F.try_variant_get(F.col("_v"), "$.Success", "boolean"), F.lit(False))
        & F.coalesce(_kind(data), F.lit("")).startswith("ARRAY")
    )
    return df.withColumn("usable", F.coalesce(ok, F.lit(False)))


def parse_company_listing(responses: DataFrame, unlisted: str | None = DEFAULT_EXCHANGE) -> DataFrame:
    """One row per Data item of every usable response, with exchange decoded
    from TradeCenterId and crawled_date = date of fetched_at. Items without a
    TradeCenterId get the exchange `unlisted`."""
    df = parsed_responses(responses).where("usable")
    items = df.select(
        "response_id",
        "fetched_at",
        F.posexplode(F.try_variant_get(F.col("_v"), "$.Data", "array<variant>")).alias("item_pos", "_i"),
    )

    def text(field: str) -> Column:
        return F.coalesce(F.try_variant_get(F.col("_i"), f"$.{field}", "string"), F.lit(""))

    center = F.try_variant_get(F.col("_i"), "$.TradeCenterId", "int")
    exchange = F.lit(DEFAULT_EXCHANGE)
    for cid, name in reversed(list(TRADE_CENTERS.items())):
        exchange = F.when(center == cid, F.lit(name)).otherwise(exchange)
    if unlisted != DEFAULT_EXCHANGE:
        given = F.coalesce(_kind(F.try_variant_get(F.col("_i"), "$.TradeCenterId", "variant")), F.lit("VOID"))
        exchange = F.when(given != "VOID", exchange).otherwise(F.lit(unlisted))
    return items.select(
        "response_id",
        F.col("item_pos").cast("int"),
        text("Symbol").alias("symbol"),
        text("CompanyName").alias("name"),
        exchange.alias("exchange"),
        text("CategoryName").alias("category"),
        F.coalesce(F.try_variant_get(F.col("_i"), "$.Price", "double"), F.lit(0.0)).alias("price"),
        F.to_date("fetched_at").alias("crawled_date"),
        "fetched_at",
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that failed or did not parse, for the ingestion report."""
    return parsed_responses(responses).where(~F.col("usable")).select("response_id", "fetched_at")


def company_page_urls(companies: DataFrame, base: str = BASE_URL) -> DataFrame:
    """Profile and news URLs of every distinct (symbol, name, exchange)."""
    df = companies.select("symbol", "name", "exchange").distinct()
    df = df.withColumn("slug", slugify(F.col("name")))
    suffix = F.when(F.col("slug") != "", F.concat(F.lit("-"), F.col("slug"))).otherwise(F.lit(""))
    profile = F.lower(F.concat(F.lit(base + "/du-lieu/"), F.col("exchange"), F.lit("/"), F.col("symbol"), suffix, F.lit(".chn")))
    news = F.concat(F.lit(base + "/doanh-nghiep/"), F.col("symbol"), F.lit("/tin-doanh-nghiep"))
    return df.select("symbol", "name", "exchange", "slug", profile.alias("profile_url"), news.alias("news_url"))


def latest_sightings(listing: DataFrame, companies: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent sighting of each of `keys` in both tables; on a
    date tie a listing row beats a directory row; among listing rows the later
    fetched_at, response_id, item_pos; among directory rows the greater
    (name, exchange, category, price) with nulls lowest."""
    cols = ["name", "exchange", "category", "price"]

    def nn(c: str) -> list[Column]:
        return [F.col(c).isNotNull().alias(f"{c}_nn"), F.col(c)]

    lst = listing.where(F.col("symbol") != "").select(
        "symbol",
        *cols,
        "crawled_date",
        F.struct(
            F.col("crawled_date"),
            F.lit(1).alias("src"),
            F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
            F.col("response_id"),
            F.col("item_pos").cast("bigint").alias("item_pos"),
            *[x for c in cols for x in nn(c)],
        ).alias("_rank"),
    )
    cmp = companies.select(
        "symbol",
        *cols,
        "crawled_date",
        F.struct(
            F.col("crawled_date"),
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("response_id"),
            F.lit(None).cast("bigint").alias("item_pos"),
            *[x for c in cols for x in nn(c)],
        ).alias("_rank"),
    )
    both = lst.unionByName(cmp)
    best = both.groupBy(*keys).agg(F.max_by(F.struct(*cols, "crawled_date"), "_rank").alias("_w"))
    return best.select("symbol", *[F.col(f"_w.{c}").alias(c) for c in cols], F.col("_w.crawled_date").alias("crawled_date"))


def ingest_company_listing(listing: DataFrame, companies: DataFrame) -> DataFrame:
    """Upsert the directory: per symbol the most recent sighting wins."""
    return latest_sightings(listing, companies, ["symbol"])


def directory_changes(listing: DataFrame, companies: DataFrame) -> DataFrame:
    """The history of the directory: one row for each period in which a company kept its
    name, exchange and category.

    `listing` has a null exchange where none was given. A missing value is taken from the
    company's sighting before, or else from the next one that has it. Spaces around texts
    and their Unicode form make no difference.
    """
    fields = ["name", "exchange", "category"]
    seen = latest_sightings(listing, companies, ["symbol", "crawled_date"])
    by_date = Window.partitionBy("symbol").orderBy("crawled_date")
    until, after = by_date.rowsBetween(Window.unboundedPreceding, 0), by_date.rowsBetween(0, Window.unboundedFollowing)
    given = {c: F.when(unicode_trim(F.col(c)) != "", F.col(c)) for c in fields}
    seen = seen.select("symbol", "crawled_date", *[given[c].alias(c) for c in fields])
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(until), F.first(c, ignorenulls=True).over(after)) for c in fields}
    filled["exchange"] = F.coalesce(filled["exchange"], F.lit(DEFAULT_EXCHANGE))
    seen = seen.select("symbol", "crawled_date", *[filled[c].alias(c) for c in fields])
    seen = seen.withColumn("same", F.struct(*[unicode_trim(nfc(F.col(c))).alias(c) for c in fields]))
    seen = seen.withColumn("begins", (~F.col("same").eqNullSafe(F.lag("same").over(by_date))).cast("int"))
    periods = seen.withColumn("period", F.sum("begins").over(by_date)).groupBy("symbol", "period").agg(
        *[F.min_by(c, "crawled_date").alias(c) for c in fields],
        F.min("crawled_date").alias("valid_from"),
        F.count("*").alias("sightings"),
    )
    ends = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("valid_from"))
    return periods.select("symbol", *fields, "valid_from", ends.alias("valid_to"), "sightings")
