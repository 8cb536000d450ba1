"""Exploratory analysis and dashboard jobs over silver and diamond.

The notebook-style analysis narrows its population in steps: all of silver, then
ages below 100, then also a recognized gender (the cohort). Each job returns the
small table behind one chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerlens.operators import distributions as dist
from layerlens.operators import labels as lab
from layerlens.operators.profiling import describe_numeric as _describe
from layerlens.operators.profiling import null_counts as _null_counts
from layerlens.operators.profiling import schema_profile as _schema_profile
from layerlens.plans import lake as lake_sql
from layerlens.plans.lake import gold, silver
from layerlens.presets import FINDINGS
from layerlens.session import run_dir
from layerlens.sources.tables import read_table
from layerlens.sources.lake import write_layer


def cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.analysis_cohort(silver(spark, base_dir))


def analysis_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows with age below 100 and gender Male or Female."""
    return cohort(spark, base_dir)


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count, mean, deviation, extremes and interpolated quartiles per numeric column."""
    return _describe(silver(spark, base_dir), exact=True)


def approx_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """As describe_numeric, with quartiles from a bounded-memory sketch (rank error ≤ n/10000)."""
    return _describe(silver(spark, base_dir), exact=False)


def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 equal-width age bins over silver rows with age below 100."""
    return dist.histogram(dist.below_age(silver(spark, base_dir)), "age", 30)


def band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort rows per ten-year age band, empty bands included."""
    return dist.band_counts(cohort(spark, base_dir))


def view_position_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort rows per view position value as stored."""
    return dist.value_counts(cohort(spark, base_dir), "view_position")


def label_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each finding token in the cohort."""
    return lab.label_frequency(cohort(spark, base_dir))


def label_counts_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (finding, gender) among silver rows with age below 100."""
    return lab.label_counts_by_group(dist.below_age(silver(spark, base_dir)), "gender")


def no_finding_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without a finding per gender among silver rows with age below 100."""
    return lab.no_finding_by_group(dist.below_age(silver(spark, base_dir)), "gender")


def group_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age quartiles and whiskers per gender in the cohort."""
    return dist.group_box_stats(cohort(spark, base_dir), "gender", "age")


def group_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of age per gender on a 100-point grid."""
    return dist.group_density(cohort(spark, base_dir), "gender", "age", 100)


def top_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent finding tokens in the cohort."""
    return lab.top_labels(lab.label_frequency(cohort(spark, base_dir)), 10)


def top_label_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each top-ten token's share of the top-ten total."""
    return lab.top_label_share(top_labels(spark, base_dir))


def label_cooccurrence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two findings occur together, per gender: the table behind a heat map of comorbidity."""
    return lab.cooccurrence_counts(cohort(spark, base_dir), "gender", ("Male", "Female"))


def finding_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each finding appears, persists or resolves from one visit of a patient to the next."""
    return lab.progression(read_table(spark, base_dir, "xray_entries").where("findings IS NOT NULL"))


def order_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings ranked by their total over genders."""
    return lab.order_by_frequency(label_counts_by_group(spark, base_dir))


def label_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 0/1 column per finding (and No_Finding) for each silver row."""
    return lab.label_flags(silver(spark, base_dir))


def finding_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per finding token occurrence of each silver row."""
    return lab.finding_tokens(silver(spark, base_dir))


def label_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered finding vocabulary of gold, written and read back for scoring."""
    vocab = lab.label_vocabulary(gold(spark, base_dir))
    return write_layer(vocab, run_dir(spark, "label_vocabulary") + "/vocabulary")


def multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 target vectors of gold rows in vocabulary order."""
    g = gold(spark, base_dir)
    return lab.multi_hot(g, lab.label_vocabulary(g))


def label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of finding indicators in the cohort."""
    return lab.label_correlation(cohort(spark, base_dir))


def dashboard_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table behind the dashboard, from diamond, stacked in one long table.

    Rows are (chart, key, value): the age histogram (all diamond ages up to 120),
    the age quartiles and whiskers per gender, the age density per gender, the rows
    per age band, the rows per view position, and the top-ten findings (lower-cased,
    as the dashboard shows them) with their shares.
    """
    d = lake_sql.diamond_layer(spark, base_dir)
    pop = d.where(F.col("age").between(0, 120) & F.col("gender").isin("Male", "Female"))
    hist = dist.histogram(pop, "age", 30).select(
        F.lit("age_histogram").alias("chart"), F.concat_ws("-", F.col("bin_start"), F.col("bin_end")).alias("key"),
        F.col("bin").cast("double").alias("position"), F.col("n").cast("double").alias("value"))
    box = dist.group_box_stats(pop).select(
        F.lit("age_box").alias("chart"), F.col("gender").alias("key"),
        F.inline(F.array(*[F.struct(F.lit(float(i)).alias("position"), F.col(c).cast("double").alias("value"))
                           for i, c in enumerate(["min", "whisker_low", "q1", "median", "q3", "whisker_high", "max"])])))
    dens = dist.group_density(pop).select(
        F.lit("age_density").alias("chart"), F.col("gender").alias("key"),
        F.col("point").cast("double").alias("position"), F.col("density").alias("value"))
    bands = dist.band_counts(pop).select(
        F.lit("age_bands").alias("chart"), F.col("band").alias("key"),
        F.col("band_id").cast("double").alias("position"), F.col("n").cast("double").alias("value"))
    views = dist.value_counts(pop, "view_position").select(
        F.lit("view_positions").alias("chart"), F.col("view_position").alias("key"),
        F.lit(None).cast("double").alias("position"), F.col("n").cast("double").alias("value"))
    lowered = pop.select(F.lower("findings").alias("findings"))
    share = lab.top_label_share(lab.top_labels(lab.label_frequency(lowered), 10))
    tops = share.select(
        F.lit("top_findings").alias("chart"), F.col("label").alias("key"),
        F.col("rank").cast("double").alias("position"), F.col("n").cast("double").alias("value"))
    shares = share.select(
        F.lit("top_finding_shares").alias("chart"), F.col("label").alias("key"),
        F.col("rank").cast("double").alias("position"), F.col("share").alias("value"))
    return hist.unionByName(box).unionByName(dens).unionByName(bands).unionByName(views).unionByName(tops).unionByName(shares)


def exploration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole exploratory analysis of silver as one long table (section, key, value).

    Sections follow the narrowing populations: present and missing values of all silver rows; the
    same for rows with age below 100, with their numeric summary, age histogram and finding counts by
    gender; then the cohort's age box and density, bands, views, token counts, top findings with their
    shares, and label correlation. Silver is written once and every section reads the stored layer.
    """
    s = lake_sql.silver_layer(spark, base_dir)
    young = dist.below_age(s)
    coh = dist.analysis_cohort(s)

    def rows(section, df, key, value):
        return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"), value.cast("double").alias("value"))

    def measures(section, df, key, names):
        value = F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names]))
        return rows(section, df.select(key.alias("of"), value), F.concat_ws("/", "of", "measure"), F.col("value"))

    top = lab.top_label_share(lab.top_labels(lab.label_frequency(coh), 10))
    parts = [
        rows("missing_all", _null_counts(s), F.col("column_name"), F.col("missing")),
        rows("profile_all", _schema_profile(s), F.col("column_name"), F.col("non_null")),
        rows("profile_below_100", _schema_profile(young), F.col("column_name"), F.col("non_null")),
        measures("numeric_summary_below_100", _describe(young), F.col("column_name"), ["n", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        rows("age_histogram", dist.histogram(young, "age", 30), F.col("bin"), F.col("n")),
        rows("findings_by_gender", lab.label_counts_by_group(young), F.concat_ws("/", "label", "gender"), F.col("n")),
        rows("no_finding_by_gender", lab.no_finding_by_group(young), F.col("gender"), F.col("n")),
        rows("age_bands", dist.band_counts(coh), F.col("band"), F.col("n")),
        rows("view_positions", dist.value_counts(coh, "view_position"), F.col("view_position"), F.col("n")),
        rows("label_frequency", lab.label_frequency(coh), F.col("label"), F.col("n")),
        measures("age_box", dist.group_box_stats(coh), F.col("gender"), ["min", "whisker_low", "q1", "median", "q3", "whisker_high", "max"]),
        rows("age_density", dist.group_density(coh), F.concat_ws("/", "gender", "point"), F.col("density")),
        measures("top_findings", top, F.col("label"), ["n", "share"]),
        rows("label_correlation", lab.label_correlation(coh), F.concat_ws("/", "label_a", "label_b"), F.col("corr")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- reference SQL (DuckDB, over the input tables as views) ----------------------------
# Each constant states the expected result of the job of the same name; tests compare
# the job's rows with it.

_SILVER = lake_sql.SILVER_ROWS_SQL
_FINDINGS_LIST = ", ".join(f"('{f}')" for f in FINDINGS)

COHORT_ROWS_SQL = f"""
SELECT * FROM ({_SILVER}) WHERE age < 100 AND gender IN ('Male', 'Female')
"""

BELOW_100_ROWS_SQL = f"SELECT * FROM ({_SILVER}) WHERE age < 100"


def _describe_sql() -> str:
    parts = []
    for c in ("follow_up", "age", "width", "height", "spacing_x", "spacing_y"):
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS std, "
            f"min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
            f"quantile_cont(v, 0.75) AS q75, max(v) AS max "
            f"FROM (SELECT CASE WHEN NOT isnan({x}) THEN {x} END AS v FROM ({_SILVER}))")
    return "\nUNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = _describe_sql()

AGE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT CAST(age AS DOUBLE) AS x FROM ({BELOW_100_ROWS_SQL}) WHERE age IS NOT NULL),
r AS (SELECT CASE WHEN max(x) > min(x) THEN min(x) ELSE min(x) - 0.5 END AS lo,
             CASE WHEN max(x) > min(x) THEN max(x) ELSE max(x) + 0.5 END AS hi FROM v),
e AS (SELECT CAST(b AS INTEGER) AS bin, lo + b * ((hi - lo) / 30.0) AS s, lo + (b + 1) * ((hi - lo) / 30.0) AS t
      FROM r, range(30) AS g(b))
SELECT bin, s AS bin_start, t AS bin_end,
       CAST((SELECT count(*) FROM v WHERE x >= e.s AND (x < e.t OR e.bin = 29)) AS BIGINT) AS n
FROM e
"""

BAND_COUNTS_SQL = f"""
WITH b AS (SELECT CAST(ceil(age / 10.0) AS INTEGER) AS band_id FROM ({COHORT_ROWS_SQL}) WHERE age > 0 AND age <= 100)
SELECT CAST(g.i AS INTEGER) AS band_id,
       '(' || CAST((g.i - 1) * 10 AS VARCHAR) || ', ' || CAST(g.i * 10 AS VARCHAR) || ']' AS band,
       CAST((SELECT count(*) FROM b WHERE b.band_id = g.i) AS BIGINT) AS n
FROM range(1, 11) AS g(i)
"""

VIEW_POSITION_COUNTS_SQL = f"""
SELECT view_position, CAST(count(*) AS BIGINT) AS n FROM ({COHORT_ROWS_SQL})
WHERE view_position IS NOT NULL GROUP BY view_position
"""

LABEL_FREQUENCY_SQL = f"""
SELECT label, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(findings, '|')) AS label FROM ({COHORT_ROWS_SQL}) WHERE findings IS NOT NULL)
GROUP BY label
"""

FINDINGS_BY_GENDER_SQL = f"""
SELECT f.label, r.gender, CAST(count(*) AS BIGINT) AS n
FROM ({BELOW_100_ROWS_SQL}) r JOIN (VALUES {_FINDINGS_LIST}) f(label) ON contains(r.findings, f.label)
WHERE r.gender IS NOT NULL
GROUP BY f.label, r.gender
"""

NO_FINDING_BY_GENDER_SQL = f"""
SELECT gender, CAST(count(*) AS BIGINT) AS n FROM ({BELOW_100_ROWS_SQL})
WHERE gender IS NOT NULL AND contains(findings, 'No Finding') GROUP BY gender
"""

AGE_BOX_SQL = f"""
WITH v AS (SELECT gender, CAST(age AS DOUBLE) AS x FROM ({COHORT_ROWS_SQL}) WHERE age IS NOT NULL),
q AS (SELECT gender, CAST(count(x) AS BIGINT) AS n, min(x) AS mn, max(x) AS mx,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY gender)
SELECT q.gender, n, mn AS min,
       (SELECT min(x) FROM v WHERE v.gender = q.gender AND x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       q1, median, q3,
       (SELECT max(x) FROM v WHERE v.gender = q.gender AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       mx AS max
FROM q
"""

AGE_DENSITY_SQL = f"""
WITH v AS (SELECT gender, CAST(age AS DOUBLE) AS x FROM ({COHORT_ROWS_SQL}) WHERE age IS NOT NULL),
s AS (SELECT gender, count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v GROUP BY gender
      HAVING count(x) >= 2 AND stddev_samp(x) > 0),
b AS (SELECT gender, n, sd * pow(CAST(n AS DOUBLE), -0.2) AS bw, lo, hi FROM s),
g AS (SELECT gender, n, bw, CAST(p AS INTEGER) AS point,
             (lo - 2 * bw) + p * ((hi - lo + 4 * bw) / 99.0) AS a FROM b, range(100) AS r(p))
SELECT g.gender, g.point, g.a AS age,
       sum(exp(-0.5 * pow((g.a - v.x) / g.bw, 2))) / (g.n * g.bw * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.gender = g.gender
GROUP BY g.gender, g.point, g.a, g.n, g.bw
"""

TOP_LABELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
FROM ({LABEL_FREQUENCY_SQL}) ORDER BY n DESC, label LIMIT 10
"""

TOP_LABEL_SHARE_SQL = f"""
SELECT rank, label, n, CAST(n AS DOUBLE) / sum(n) OVER () AS share FROM ({TOP_LABELS_SQL})
"""

FINDING_RANK_SQL = f"""
SELECT label, CAST(sum(n) AS BIGINT) AS total,
       CAST(row_number() OVER (ORDER BY sum(n) DESC, label) AS INTEGER) AS rank
FROM ({FINDINGS_BY_GENDER_SQL}) GROUP BY label
"""

LABEL_FLAGS_SQL = "SELECT image_id, " + ", ".join(
    f"CAST(coalesce(contains(findings, '{f}'), false) AS INTEGER) AS {f}" for f in FINDINGS
) + f", CAST(coalesce(contains(findings, 'No Finding'), false) AS INTEGER) AS No_Finding FROM ({_SILVER})"

FINDING_TOKENS_SQL = f"""
SELECT image_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS label
FROM (SELECT image_id, string_split(findings, '|') AS t FROM ({_SILVER}) WHERE findings IS NOT NULL)
"""

VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id, label
FROM (SELECT DISTINCT unnest(string_split(findings, '|')) AS label FROM ({lake_sql.GOLD_ROWS_SQL})
      WHERE findings IS NOT NULL)
WHERE label <> 'No Finding'
"""

MULTI_HOT_SQL = f"""
WITH v AS (SELECT list(label ORDER BY label_id) AS vocab FROM ({VOCABULARY_SQL})),
r AS (SELECT image_id, list_filter(string_split(findings, '|'), lambda x: x <> 'No Finding') AS labels
      FROM ({lake_sql.GOLD_ROWS_SQL}) WHERE findings IS NOT NULL)
SELECT image_id, labels, list_transform(vocab, lambda t: CAST(list_contains(labels, t) AS INTEGER)) AS target FROM r, v
"""

LABEL_CORRELATION_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, list_distinct(string_split(findings, '|')) AS t
           FROM ({COHORT_ROWS_SQL}) WHERE findings IS NOT NULL),
tok AS (SELECT rid, unnest(t) AS label FROM r),
n AS (SELECT count(*) AS total FROM r),
s AS (SELECT label, count(*) AS na FROM tok GROUP BY label),
p AS (SELECT a.label AS la, b.label AS lb, count(*) AS nab FROM tok a JOIN tok b ON a.rid = b.rid GROUP BY 1, 2)
SELECT a.label AS label_a, b.label AS label_b,
       CASE WHEN a.na * (n.total - a.na) * b.na * (n.total - b.na) > 0
            THEN (CAST(n.total AS DOUBLE) * coalesce(p.nab, 0) - CAST(a.na AS DOUBLE) * b.na)
                 / sqrt(CAST(a.na AS DOUBLE) * (n.total - a.na) * b.na * (n.total - b.na)) END AS corr
FROM s a CROSS JOIN s b CROSS JOIN n LEFT JOIN p ON p.la = a.label AND p.lb = b.label
"""

_FINDING_ROWS = "(SELECT unnest([" + ", ".join(f"'{x}'" for x in FINDINGS) + "]) AS label)"

COOCCURRENCE_SQL = f"""
SELECT g.gender, a.label AS label_a, b.label AS label_b,
       count(c.findings) FILTER (contains(c.findings, a.label) AND contains(c.findings, b.label)) AS n
FROM (VALUES ('Male'), ('Female')) g(gender) CROSS JOIN {_FINDING_ROWS} a CROSS JOIN {_FINDING_ROWS} b
LEFT JOIN ({COHORT_ROWS_SQL}) c ON c.gender = g.gender GROUP BY ALL
"""

PROGRESSION_SQL = f"""
WITH v AS (SELECT patient_id, follow_up, label, bool_or(contains(findings, label)) AS has
           FROM xray_entries, {_FINDING_ROWS} WHERE findings IS NOT NULL GROUP BY ALL),
p AS (SELECT label, has, lead(has) OVER (PARTITION BY patient_id, label ORDER BY follow_up) AS later FROM v)
SELECT label, count(*) FILTER (NOT has AND later) AS appeared, count(*) FILTER (has AND NOT later) AS resolved,
       count(*) FILTER (has AND later) AS persisted, count(*) FILTER (NOT has AND NOT later) AS absent
FROM p WHERE later IS NOT NULL GROUP BY label
"""
