"""Retail invoice lines: canonical transactions, RFM summaries and sequences.

Raw lines are dirty: guest checkouts without a customer, padded ids, junk
dates, zero and negative quantities, re-sent copies. The canonical table
keeps one row per distinct line and signs returns negative; everything
downstream reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import parse_timestamp_ntz
from patronage.operators.quality import Contract, Rule

DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"
SALT = "cx-salt-1"

TRANSACTION_COLUMNS = ["customer_id", "transaction_id", "transaction_dt", "stock_code", "amount_usd",
                       "transaction_type", "country"]


def classify_lines(raw: DataFrame, require_customer: bool = True) -> DataFrame:
    """Distinct raw lines with canonical columns and an ``outcome``.

    ``outcome`` is ``kept`` or the first reason a line is unusable:
    ``no_customer``, ``bad_date`` or ``zero_amount``. ``line`` is the raw line, and
    ``copies`` says how often it was sent.
    """
    lines = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    cust = F.trim(F.col("customer_id"))
    returned = F.coalesce(F.col("return_flag"), F.lit(0)) == 1
    gross = F.col("quantity").cast("double") * F.col("price")
    amount = F.when(returned, -gross).otherwise(gross)
    ts = parse_timestamp_ntz(F.col("invoice_date"), DATE_PATTERN)
    out = lines.select(
        F.when(cust != "", cust).alias("customer_id"),
        F.col("invoice").alias("transaction_id"),
        ts.alias("transaction_dt"),
        "stock_code",
        amount.alias("amount_usd"),
        F.when(returned, F.lit("RETURN")).otherwise(F.lit("PURCHASE")).alias("transaction_type"),
        "country", "acquisition_channel", F.struct(*raw.columns).alias("line"), "copies")
    outcome = F.when(F.col("transaction_dt").isNull(), F.lit("bad_date")) \
        .when(F.col("amount_usd").isNull() | (F.col("amount_usd") == 0), F.lit("zero_amount")) \
        .otherwise(F.lit("kept"))
    if require_customer:
        outcome = F.when(F.col("customer_id").isNull(), F.lit("no_customer")).otherwise(outcome)
    return out.withColumn("outcome", outcome)


def canonical_transactions(raw: DataFrame, require_customer: bool = True, keep_channel: bool = False) -> DataFrame:
    kept = classify_lines(raw, require_customer).where(F.col("outcome") == "kept")
    cols = TRANSACTION_COLUMNS + (["acquisition_channel"] if keep_channel else [])
    return kept.select(*cols)


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Purchases that count towards spend: a known customer and an amount above zero."""
    return tx.where(F.col("customer_id").isNotNull() & (F.col("amount_usd") > 0))


def purchase_days(tx: DataFrame) -> DataFrame:
    """One row per customer and calendar day with the day's summed value."""
    return (tx.groupBy("customer_id", F.to_date("transaction_dt").alias("day"))
            .agg(F.sum("amount_usd").alias("value")))


def rfm_summary(tx: DataFrame, end: str | None = None) -> DataFrame:
    """Frequency, recency, age T and mean repeat spend per customer, in days.

    ``end`` defaults to the latest purchase day in the table (one scalar).
    Rows after ``end`` are ignored.
    """
    days = purchase_days(tx)
    if end is None:
        end_day = days.agg(F.max("day").alias("d")).collect()[0]["d"]
    else:
        end_day = F.lit(end).cast("date")
        days = days.where(F.col("day") <= end_day)
    end_col = F.lit(end_day) if not isinstance(end_day, Column) else end_day
    per = days.groupBy("customer_id").agg(
        F.count("*").alias("__n"), F.min("day").alias("__first"), F.max("day").alias("__last"),
        F.sum("value").alias("__total"), F.min_by("value", "day").alias("__first_value"))
    frequency = F.col("__n") - 1
    return per.select(
        "customer_id",
        frequency.cast("bigint").alias("frequency"),
        F.datediff("__last", "__first").cast("bigint").alias("recency"),
        F.datediff(end_col, F.col("__first")).cast("bigint").alias("T"),
        F.when(frequency > 0, (F.col("__total") - F.col("__first_value")) / frequency)
         .otherwise(F.lit(0.0)).alias("monetary_value"))


def purchase_churn_label(rfm: DataFrame, days: int = 90) -> DataFrame:
    inactive = F.col("T") - F.col("recency")
    return rfm.select("customer_id", inactive.cast("bigint").alias("inactive_duration"),
                      (inactive > days).cast("int").alias("churn_label"))


def customer_cohorts(tx_with_channel: DataFrame) -> DataFrame:
    """First-purchase month and first known acquisition channel per customer."""
    first_channel = F.min(F.when(F.col("acquisition_channel").isNotNull(),
                                 F.struct("transaction_dt", "acquisition_channel")))
    per = tx_with_channel.groupBy("customer_id").agg(
        F.min("transaction_dt").alias("__first"), first_channel.alias("__ch"))
    per = per.select("customer_id", F.date_format("__first", "yyyy-MM").alias("cohort_month"),
                     F.coalesce(F.col("__ch.acquisition_channel"), F.lit("Unknown")).alias("acquisition_channel"))
    sizes = per.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return per.join(sizes, "cohort_month").select("customer_id", "cohort_month", "acquisition_channel", "cohort_size")


def daily_sales(tx: DataFrame) -> DataFrame:
    """Sales per calendar day from the first to the last day, zero-filled."""
    daily = tx.groupBy(F.to_date("transaction_dt").alias("day")).agg(
        F.sum("amount_usd").alias("sales"), F.count("*").alias("n_lines"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (calendar.join(daily, "day", "left")
            .select("day", F.coalesce("sales", F.lit(0.0)).alias("sales"),
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")))


def purchase_sequences(tx: DataFrame, min_len: int = 2) -> DataFrame:
    """Date-ordered purchase-day values per customer.

    A customer's list holds at most one entry per calendar day of the data,
    so its size is bounded by the span of the data, not by the row count.
    """
    days = purchase_days(tx)
    seq = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("__s"))
    return (seq.select("customer_id", F.col("__s.day").alias("days"), F.col("__s.value").alias("values"),
                       F.size("__s").cast("int").alias("length"))
            .where(F.col("length") >= min_len))


def next_value_windows(seqs: DataFrame, k: int = 5) -> DataFrame:
    """Training windows (k values before the last, target the last) and scoring windows."""
    n = F.col("length")
    train = seqs.where(n > k).select(
        "customer_id", F.lit("train").alias("role"),
        F.slice("values", n - k, k).alias("window"), F.element_at("values", -1).alias("target"))
    pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(k) - n, F.lit(0)))
    last = F.slice("values", F.greatest(n - k + 1, F.lit(1)), k)
    score = seqs.select("customer_id", F.lit("score").alias("role"), F.concat(pad, last).alias("window"),
                        F.lit(None).cast("double").alias("target"))
    return train.unionByName(score)


def retail_contract() -> Contract:
    """Data contract of the raw invoice lines: declared types and the rules counted."""
    return Contract(
    columns={"invoice": "string", "stock_code": "string", "description": "string", "quantity": "bigint",
             "price": "double", "invoice_date": "string", "customer_id": "string", "country": "string",
             "return_flag": "int"},
    mandatory=["invoice", "stock_code", "quantity", "price", "invoice_date", "customer_id", "country"],
    rules=[
        Rule("customer_id_null", F.col("customer_id").isNull()),
        Rule("invoice_date_unparseable", parse_timestamp_ntz(F.col("invoice_date"), DATE_PATTERN).isNull()),
        Rule("quantity_not_positive", F.coalesce(F.col("quantity") <= 0, F.lit(False))),
        Rule("price_negative", F.coalesce(F.col("price") < 0, F.lit(False))),
        Rule("price_zero", F.coalesce(F.col("price") == 0, F.lit(False))),
        Rule("return_flag_not_allowed", ~F.coalesce(F.col("return_flag").isin(0, 1), F.lit(False))),
        Rule("description_null", F.col("description").isNull()),
    ])


def hash_identifier(col: Column, salt: str = SALT) -> Column:
    """Lower-case hex SHA-256 of the salt followed by the trimmed id; null stays null."""
    return F.when(col.isNotNull(), F.sha2(F.concat(F.lit(salt), F.trim(col)), 256))


def hash_pii(raw: DataFrame, columns: list[str], salt: str = SALT) -> DataFrame:
    out = raw
    for c in columns:
        out = out.withColumn(c, hash_identifier(F.col(c), salt))
    return out


def rate_features(tx: DataFrame) -> DataFrame:
    """Spend and purchases per active month (months with at least one transaction) per customer."""
    per = tx.groupBy("customer_id").agg(
        F.sum("amount_usd").alias("spend"), F.count_distinct("transaction_id").alias("purchases"),
        F.count_distinct(F.trunc(F.col("transaction_dt").cast("date"), "month")).alias("active_months"))
    return per.select("customer_id", "spend", "purchases", "active_months",
                      F.try_divide(F.col("spend"), F.col("active_months")).alias("spend_per_active_month"),
                      F.try_divide(F.col("purchases"), F.col("active_months")).alias("purchases_per_active_month"))


def sanitize_rfm(rfm: DataFrame, floor: float = 1e-4) -> DataFrame:
    """RFM made safe for the likelihoods: nulls become 0, recency at most T, frequency at least 0
    (and 0 when recency is 0), T and monetary value at least ``floor``."""
    f = F.greatest(F.coalesce(F.col("frequency"), F.lit(0)), F.lit(0))
    T = F.coalesce(F.col("T"), F.lit(0))
    rec = F.least(F.coalesce(F.col("recency"), F.lit(0)), T)
    return rfm.select(
        "customer_id", F.when(rec == 0, F.lit(0)).otherwise(f).cast("bigint").alias("frequency"),
        rec.cast("bigint").alias("recency"),
        F.greatest(T.cast("double"), F.lit(floor)).alias("T"),
        F.greatest(F.coalesce(F.col("monetary_value"), F.lit(0.0)), F.lit(floor)).alias("monetary_value"))
