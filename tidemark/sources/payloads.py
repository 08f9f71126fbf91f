"""Parsing of landed fundamentals, company-overview and symbol-search replies.

Replies are JSON text whose leaves are all strings.  Error replies (``Note``,
``Information``, ``Error Message``), truncated text and non-objects never fail
a job: ``from_json`` yields nulls for them and ``json_object_keys`` tells a
real object (even ``{}``) from anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import clean_ticker, parse_decimal

S = T.StringType()

_EARNING = T.StructType([T.StructField("fiscalDateEnding", S), T.StructField("reportedDate", S), T.StructField("reportedEPS", S)])
_REPORT = T.StructType(
    [
        T.StructField("fiscalDateEnding", S),
        T.StructField("totalRevenue", S),
        T.StructField("netIncome", S),
        T.StructField("totalAssets", S),
        T.StructField("shortTermDebt", S),
        T.StructField("longTermDebt", S),
    ]
)
FUNDAMENTALS_REPLY = T.StructType(
    [
        T.StructField("quarterlyEarnings", T.ArrayType(_EARNING)),
        T.StructField("quarterlyReports", T.ArrayType(_REPORT)),
    ]
)

# Feeds of the fundamentals table and the list key each reply must hold.
FUNDAMENTAL_FEEDS = {
    "EARNINGS": "quarterlyEarnings",
    "INCOME_STATEMENT": "quarterlyReports",
    "BALANCE_SHEET": "quarterlyReports",
}
# Income and balance-sheet reports beyond this many (newest first) are ignored.
REPORT_LIMIT = 60

FUNDAMENTAL_COLUMNS = ["ticker", "date", "reported_eps", "revenue", "net_income", "total_assets", "total_debt"]

# Overview reply keys and the profile columns they fill, in output order.
PROFILE_FIELDS = [
    ("Name", "name"),
    ("Sector", "sector"),
    ("Industry", "industry"),
    ("MarketCapitalization", "market_cap"),
    ("PERatio", "pe_ratio"),
    ("52WeekHigh", "week52_high"),
    ("52WeekLow", "week52_low"),
    ("DividendYield", "dividend_yield"),
]
PROFILE_COLUMNS = ["ticker"] + [c for _, c in PROFILE_FIELDS]
OVERVIEW_REPLY = T.StructType([T.StructField(k, S) for k, _ in PROFILE_FIELDS])

# Top-level keys that mark a vendor error reply.
ERROR_KEYS = ["Note", "Information", "Error Message"]

_MATCH = T.StructType(
    [
        T.StructField("1. symbol", S),
        T.StructField("2. name", S),
        T.StructField("3. type", S),
        T.StructField("4. region", S),
        T.StructField("8. currency", S),
    ]
)
SEARCH_REPLY = T.StructType([T.StructField("bestMatches", T.ArrayType(_MATCH))])
SEARCH_LIMIT = 10
DEFAULT_CURRENCY = "USD"


def _earliest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep each key's earliest request (requested_at, then payload_id)."""
    w = Window.partitionBy(*keys).orderBy("requested_at", "payload_id")
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def usable_fundamental_replies(payloads: DataFrame) -> DataFrame:
    """Per (ticker, feed) the earliest reply that is a JSON object holding its list key."""
    return _earliest(usable_fundamental_rows(payloads), ["ticker", "feed"]).select(
        "ticker", "feed", "requested_at", "payload_id", "j"
    )


def usable_fundamental_rows(payloads: DataFrame) -> DataFrame:
    """Every fundamentals reply that is a JSON object holding its feed's list key, parsed as ``j``."""
    feeds = list(FUNDAMENTAL_FEEDS)
    parsed = payloads.filter(F.col("feed").isin(feeds)).select(
        clean_ticker("request").alias("ticker"),
        "feed",
        "requested_at",
        "payload_id",
        "payload",
        F.json_object_keys("payload").alias("_keys"),
        F.from_json("payload", FUNDAMENTALS_REPLY).alias("j"),
    )
    earnings = F.col("j.quarterlyEarnings")
    reports = F.col("j.quarterlyReports")
    return parsed.filter(
        F.col("_keys").isNotNull()
        & F.when(F.col("feed") == "EARNINGS", earnings.isNotNull()).otherwise(reports.isNotNull())
    ).drop("_keys")


def fundamentals_from_replies(chosen: DataFrame) -> DataFrame:
    """Quarterly fundamentals from the chosen reply of each (ticker, feed).

    Earnings give reported EPS for every listed quarter; income and balance
    sheets give revenue, net income, assets and debt for their first 60
    quarters.  A quarter listed twice keeps its first element.  Tickers that
    lack any of the three feeds are dropped; a quarter missing from one feed
    has nulls in that feed's columns.
    """
    earnings = chosen.filter(F.col("feed") == "EARNINGS").select(
        "ticker",
        "feed",
        F.posexplode("j.quarterlyEarnings").alias("pos", "e"),
    ).select(
        "ticker",
        "feed",
        "pos",
        F.col("e.fiscalDateEnding").alias("fiscal"),
        parse_decimal("e.reportedEPS").alias("reported_eps"),
        F.lit(None).cast("double").alias("revenue"),
        F.lit(None).cast("double").alias("net_income"),
        F.lit(None).cast("double").alias("total_assets"),
        F.lit(None).cast("double").alias("total_debt"),
    )
    reports = chosen.filter(F.col("feed") != "EARNINGS").select(
        "ticker",
        "feed",
        F.posexplode(F.slice("j.quarterlyReports", 1, REPORT_LIMIT)).alias("pos", "r"),
    )
    income = reports.filter(F.col("feed") == "INCOME_STATEMENT")
    balance = reports.filter(F.col("feed") == "BALANCE_SHEET")
    nulls = F.lit(None).cast("double")
    income = income.select(
        "ticker",
        "feed",
        "pos",
        F.col("r.fiscalDateEnding").alias("fiscal"),
        nulls.alias("reported_eps"),
        parse_decimal("r.totalRevenue").alias("revenue"),
        parse_decimal("r.netIncome").alias("net_income"),
        nulls.alias("total_assets"),
        nulls.alias("total_debt"),
    )
    balance = balance.select(
        "ticker",
        "feed",
        "pos",
        F.col("r.fiscalDateEnding").alias("fiscal"),
        nulls.alias("reported_eps"),
        nulls.alias("revenue"),
        nulls.alias("net_income"),
        parse_decimal("r.totalAssets").alias("total_assets"),
        (
            F.coalesce(parse_decimal("r.shortTermDebt"), F.lit(0.0))
            + F.coalesce(parse_decimal("r.longTermDebt"), F.lit(0.0))
        ).alias("total_debt"),
    )
    rows = (
        earnings.unionByName(income)
        .unionByName(balance)
        .withColumn("date", F.col("fiscal").try_cast("date"))
        .filter(F.col("date").isNotNull())
    )
    values = ["reported_eps", "revenue", "net_income", "total_assets", "total_debt"]
    # First element of each date within one list.
    first = (
        rows.groupBy("ticker", "feed", "date")
        .agg(F.min_by(F.struct(*values), "pos").alias("v"))
        .select("ticker", "feed", "date", "v.*")
    )
    complete = (
        chosen.groupBy("ticker").agg(F.count_distinct("feed").alias("feeds")).filter(F.col("feeds") == 3)
    )
    merged = first.groupBy("ticker", "date").agg(*[F.max(c).alias(c) for c in values])
    return merged.join(complete.select("ticker"), "ticker", "left_semi").select(*FUNDAMENTAL_COLUMNS)


def parse_fundamentals(payloads: DataFrame) -> DataFrame:
    """Quarterly fundamentals table (ticker, date) from landed vendor replies."""
    return fundamentals_from_replies(usable_fundamental_replies(payloads))


def published_fundamentals(payloads: DataFrame) -> DataFrame:
    """Fundamentals as they became known: (ticker, published, fiscal_date, values), one row for each newest quarter.

    A quarter is published on the reported date of its earnings; one without a readable date never is, and one that comes
    after a later quarter never is the newest.
    """
    replies = usable_fundamental_replies(payloads)
    listed = replies.where("feed = 'EARNINGS'").select("ticker", F.posexplode("j.quarterlyEarnings").alias("pos", "e")).select(
        "ticker", "pos", F.col("e.fiscalDateEnding").try_cast("date").alias("date"), F.col("e.reportedDate").try_cast("date").alias("published"))
    # The first element counts where a quarter is listed twice, with or without a date.
    released = listed.groupBy("ticker", "date").agg(F.min_by(F.struct("published"), "pos")["published"].alias("published"))
    rows = fundamentals_from_replies(replies).join(released.where("published is not null"), ["ticker", "date"])
    known = F.max("date").over(Window.partitionBy("ticker").orderBy("published"))
    return rows.withColumn("_newest", known).where("date = _newest").select(
        "ticker", "published", F.col("date").alias("fiscal_date"), *FUNDAMENTAL_COLUMNS[2:])


def parse_profiles(payloads: DataFrame) -> DataFrame:
    """Company profile dimension from company-overview replies.

    Per ticker the earliest usable reply is used and never refreshed.  An
    empty object is usable and yields a row of nulls, so the ticker is not
    requested again; error replies and non-objects are not usable.  Field text
    is kept exactly as sent, including ``"None"``.
    """
    parsed = payloads.filter(F.col("feed") == "OVERVIEW").select(
        clean_ticker("request").alias("ticker"),
        "requested_at",
        "payload_id",
        F.json_object_keys("payload").alias("_keys"),
        F.from_json("payload", OVERVIEW_REPLY).alias("j"),
    )
    is_error = F.exists("_keys", lambda k: k.isin(ERROR_KEYS))
    usable = parsed.filter(F.col("_keys").isNotNull() & ~is_error)
    return _earliest(usable, ["ticker"]).select(
        "ticker", *[F.col("j").getField(k).alias(c) for k, c in PROFILE_FIELDS]
    )


def parse_symbol_matches(payloads: DataFrame, k: int = SEARCH_LIMIT) -> DataFrame:
    """Ranked symbol-search matches, the first ``k`` of each request, in list order.

    Keywords shorter than two characters (after trimming) give no rows, as do
    missing replies and replies without a ``bestMatches`` list.  A match
    without a currency is quoted in USD.
    """
    parsed = payloads.filter(F.col("feed") == "SYMBOL_SEARCH").select(
        "payload_id",
        F.trim("request").alias("keywords"),
        F.json_object_keys("payload").alias("_keys"),
        F.from_json("payload", SEARCH_REPLY).alias("j"),
    )
    ok = parsed.filter(
        (F.length("keywords") >= 2) & F.col("_keys").isNotNull() & F.col("j.bestMatches").isNotNull()
    )
    exploded = ok.select(
        "payload_id", "keywords", F.posexplode(F.slice("j.bestMatches", 1, k)).alias("pos", "m")
    )
    return exploded.select(
        "payload_id",
        "keywords",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("m").getField("1. symbol").alias("symbol"),
        F.col("m").getField("2. name").alias("name"),
        F.col("m").getField("3. type").alias("type"),
        F.col("m").getField("4. region").alias("region"),
        F.coalesce(F.col("m").getField("8. currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
    )
