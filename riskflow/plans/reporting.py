"""Reports over the policy book, its histories, claims and driving behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow import domain
from riskflow.operators.claims import claim_events
from riskflow.operators.dimensions import scd2_current, scd2_replay
from riskflow.plans import dimensions, telemetry
from riskflow.plans.inputs import read_input

# ---- transforms -------------------------------------------------------------------


def extract_changes(extracts: DataFrame, columns=domain.POLICY_COLUMNS) -> DataFrame:
    """Policies added and removed, and raw values changed, from each dated extract to the next.

    Values are compared exactly, as text. One join of the table with itself on policy and
    date; the dates themselves are one row per extract.
    """
    rows = extracts.select("extract_date", "policy_ref", F.array(*[F.col(c).cast("string") for c in columns]).alias("v")).distinct()
    by_date = Window.orderBy("extract_date")
    dates = extracts.select("extract_date").distinct().select(
        "extract_date", F.lead("extract_date").over(by_date).alias("next_date"), F.lag("extract_date").over(by_date).isNotNull().alias("_rf_later"))
    dated = rows.join(dates, "extract_date")
    before = dated.where("next_date IS NOT NULL").select(F.col("next_date").alias("extract_date"), "policy_ref", F.col("v").alias("old"))
    after = dated.where("_rf_later").select("extract_date", "policy_ref", F.col("v").alias("new"))
    names = F.array(*[F.lit(c) for c in columns])
    entry = lambda change, column, old, new: F.struct(
        change.alias("change"), column.cast("string").alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    null = F.lit(None)
    values = F.transform(names, lambda name, i: entry(F.lit("changed"), name, F.get("old", i), F.get("new", i)))
    changes = (
        F.when(F.col("old").isNull(), F.array(entry(F.lit("added"), null, null, null)))
        .when(F.col("new").isNull(), F.array(entry(F.lit("removed"), null, null, null)))
        .otherwise(F.filter(values, lambda x: ~x.old_value.eqNullSafe(x.new_value)))
    )
    return before.join(after, ["extract_date", "policy_ref"], "full").select("extract_date", "policy_ref", F.inline(changes))


def daily_portfolio(vehicles: DataFrame, policyholders: DataFrame, loads: list) -> DataFrame:
    """Policies, persons and insured value by car use and the holder's occupation, for every day
    from the first to the last of the ``loads`` dates.

    Histories only change at loads, so versions are matched and counted once per load, by
    equality of person and load, and the counts then repeat for the days up to the next.
    """
    def in_force(history: DataFrame) -> DataFrame:
        instant = lambda day: F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)
        holds = lambda day: (F.col("effective_start") <= instant(day)) & (F.col("effective_end").isNull() | (F.col("effective_end") > instant(day)))
        days = F.array(*[F.lit(day) for day in loads]) if loads else F.array().cast("array<date>")
        return history.withColumn("load", F.explode(F.filter(days, holds)))

    held = in_force(vehicles).select("load", "ID", "CAR_USE", "BLUEBOOK")
    holders = in_force(policyholders).select("load", "ID", "OCCUPATION")
    counts = held.join(holders, ["load", "ID"], "left").groupBy("load", "CAR_USE", "OCCUPATION").agg(
        F.count(F.lit(1)).alias("policies"), F.count_distinct("ID").alias("persons"), F.coalesce(F.sum("BLUEBOOK"), F.lit(0.0)).alias("insured_value"))
    last = F.lit(None).cast("date")
    for day, following in zip(loads, loads[1:]):
        last = F.when(F.col("load") == F.lit(day), F.date_sub(F.lit(following), 1)).otherwise(last)
    days = F.sequence("load", F.coalesce(last, F.col("load")))
    return counts.select(F.explode(days).alias("day"), "CAR_USE", "OCCUPATION", "policies", "persons", "insured_value")


def segment_costs(policies: DataFrame) -> DataFrame:
    """Claim frequency and cost per URBANICITY and CAR_TYPE, with subtotals and a total, from
    one row per policy with its number of ``claims`` and their ``amount``."""
    level = 2 - F.grouping("CAR_TYPE") - F.grouping("URBANICITY")
    n, claims, amount = F.count(F.lit(1)), F.sum("claims"), F.coalesce(F.sum("amount"), F.lit(0.0))
    return policies.rollup("URBANICITY", "CAR_TYPE").agg(
        level.cast("int").alias("level"), n.alias("policies"), claims.alias("claims"), amount.alias("claim_amount"),
        (claims / n).alias("claims_per_policy"), (amount / n).alias("cost_per_policy"),
    ).select("level", "URBANICITY", "CAR_TYPE", "policies", "claims", "claim_amount", "claims_per_policy", "cost_per_policy")


def score_new_claims(loads: DataFrame, k: float = domain.OUTLIER_K) -> DataFrame:
    """Fraud and risk flags of every claim in the load that first reports it.

    A claim is compared with all claims of its own load only, so later loads never change
    its score.
    """
    claims = loads.where("CLAIM_FLAG = 1").select(
        "extract_date", "policy_ref", "ID", "CAR_TYPE", F.col("CLM_AMT").alias("claim_amount"), "BLUEBOOK")
    peers = claims.groupBy(F.col("extract_date").alias("_rf_date"), F.col("CAR_TYPE").alias("_rf_type")).agg(
        F.avg("claim_amount").alias("mean"), F.stddev_samp("claim_amount").alias("sd"), F.min("claim_amount").alias("lo"), F.max("claim_amount").alias("hi"))
    claimants = claims.groupBy("extract_date", "ID").agg((F.count_distinct("policy_ref") >= 2).alias("repeated"))
    first = claims.groupBy("policy_ref").agg(F.min("extract_date").alias("extract_date"))
    new = claims.join(first, ["policy_ref", "extract_date"]).join(claimants, ["extract_date", "ID"], "left")
    same_peers = (F.col("extract_date") == F.col("_rf_date")) & F.col("CAR_TYPE").eqNullSafe(F.col("_rf_type"))
    decided = lambda flag: F.coalesce(flag, F.lit(False))
    flags = new.join(peers, same_peers, "left").select(
        "policy_ref", "ID", F.col("extract_date").alias("reported_date"), "claim_amount",
        decided((F.abs(F.col("claim_amount") - F.col("mean")) > k * F.col("sd")) & (F.col("lo") < F.col("hi"))).alias("amount_outlier"),
        decided(F.col("claim_amount") > F.col("BLUEBOOK")).alias("exceeds_value"),
        decided(F.col("repeated")).alias("repeat_claimant"),
    )
    score = sum((F.col(c).cast("int") for c in ("amount_outlier", "exceeds_value", "repeat_claimant")), F.lit(0))
    return flags.withColumn("risk_score", score)


def cut_trips(readings: DataFrame, gap_ms: int = 1_800_000, speed_signal: str = "ROAD_SPEED") -> DataFrame:
    """Trips of each device: readings more than ``gap_ms`` apart belong to different ones.

    Readings are first combined per device and time slot of ``gap_ms``, which no gap can split,
    so a busy device sends a few rows per day to the step that puts its slots in order.
    """
    speed = F.when((F.col("PID") == speed_signal) & ~F.col("VALUE_OUTLIER"), F.col("value"))
    slots = readings.where("device_id IS NOT NULL AND timestamp IS NOT NULL").groupBy("device_id", F.floor(F.col("timestamp") / F.lit(gap_ms)).alias("slot")).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("readings"),
        F.count_if("is_anomaly").alias("anomalies"), F.max(speed).alias("max_speed"))
    in_order = Window.partitionBy("device_id").orderBy("slot")
    starts = F.coalesce(F.col("start") - F.lag("end").over(in_order) > gap_ms, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("trip_no", F.sum("starts").over(in_order).cast("int"))
    return numbered.groupBy("device_id", "trip_no").agg(
        F.min("start").alias("start_timestamp"), F.max("end").alias("end_timestamp"), F.sum("readings").alias("readings"),
        F.sum("anomalies").alias("anomalies"), F.max("max_speed").alias("max_speed"))


def _policyholder_rows(extracts: DataFrame) -> DataFrame:
    return scd2_replay(dimensions.policyholder_loads(extracts), ["ID"], "load_time")


# ---- jobs ---------------------------------------------------------------------------


def policy_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed from each policy extract to the next, value by value."""
    return extract_changes(read_input(spark, data_dir, "policy_extracts"))


def portfolio_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insured portfolio of every day, as the histories have it."""
    extracts = read_input(spark, data_dir, "policy_extracts")
    return daily_portfolio(dimensions.vehicle_history_rows(extracts), _policyholder_rows(extracts), dimensions.extract_dates(extracts))


def claim_cost_by_segment(spark: SparkSession, data_dir: str, seed: int = domain.SEED) -> DataFrame:
    """Claim frequency and cost of the latest policies by area and car type."""
    extracts = read_input(spark, data_dir, "policy_extracts")
    latest = extracts.agg(F.max("extract_date")).first()[0]
    as_of = dimensions.load_time(latest)
    policies = dimensions.clean_extract(extracts.where(F.col("extract_date") == F.lit(latest)), as_of).withColumn("POLICY_ID", F.col("policy_ref"))
    costs = claim_events(policies, as_of, seed).groupBy(F.col("POLICY_ID").alias("policy_ref")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount"))
    vehicles = scd2_current(dimensions.vehicle_history_rows(extracts)).select("policy_ref", "CAR_TYPE")
    holders = scd2_current(_policyholder_rows(extracts)).select("ID", "URBANICITY")
    each = policies.select("policy_ref", "ID").join(vehicles, "policy_ref", "left").join(holders, "ID", "left").join(costs, "policy_ref", "left")
    return segment_costs(each.fillna(0, ["claims"]))


def claim_intake_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and risk scores of claims as they are first reported."""
    return score_new_claims(dimensions.all_loads(read_input(spark, data_dir, "policy_extracts")))


def device_trips(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each vehicle's trips with their length, anomalies and top speed."""
    silver = telemetry.silver_from_raw(read_input(spark, data_dir, "telemetry_raw"))
    return cut_trips(telemetry.flag_readings(silver), gap_ms)


# ---- reference SQL (DuckDB) ------------------------------------------------------------

POLICY_EXTRACT_CHANGES_SQL = f"""
WITH ex AS (SELECT DISTINCT * FROM policy_extracts),
dates AS (SELECT extract_date AS d, lead(extract_date) OVER (ORDER BY extract_date) AS nd FROM (SELECT DISTINCT extract_date FROM ex)),
pairs AS (
    SELECT nd AS extract_date, COALESCE(a.policy_ref, b.policy_ref) AS policy_ref, a.policy_ref IS NULL AS is_new, b.policy_ref IS NULL AS is_gone,
           {", ".join(f"CAST(a.{c} AS VARCHAR) AS a_{c}, CAST(b.{c} AS VARCHAR) AS b_{c}" for c in domain.POLICY_COLUMNS)}
    FROM dates
    JOIN (SELECT DISTINCT extract_date AS ld, policy_ref AS p FROM ex) k ON k.ld IN (d, nd) AND nd IS NOT NULL
    LEFT JOIN ex a ON a.extract_date = d AND a.policy_ref = k.p
    LEFT JOIN ex b ON b.extract_date = nd AND b.policy_ref = k.p
)
SELECT DISTINCT extract_date, policy_ref, CASE WHEN is_new THEN 'added' ELSE 'removed' END AS change,
       CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM pairs WHERE is_new OR is_gone
""" + "".join(
    f"UNION ALL SELECT DISTINCT extract_date, policy_ref, 'changed', '{c}', a_{c}, b_{c} FROM pairs "
    f"WHERE NOT is_new AND NOT is_gone AND a_{c} IS DISTINCT FROM b_{c}\n" for c in domain.POLICY_COLUMNS
)
