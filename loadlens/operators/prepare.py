"""Table preparation: missing values, feature crosses, scaling, encoding, splits.

Fitted transforms follow one pattern: ``fit_*`` computes a small statistics
row (one aggregate pass), which is stored and applied as literals, so a new
table is scaled exactly like the fitting table.

Splits are seeded hashes of the row key, independent of row order and
partitioning.  The exact stratified split ranks rows within their class
without a window over the whole class: rows are counted per (class, hash
bucket), the running count locates the bucket where each class's quota
falls, and only that bucket's rows are ranked individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.operators.quantiles import exact_quantiles

from loadlens.operators.explore import numeric_columns

MAX_VOCABULARY = 10_000
HASH_BITS = 62
BUCKET_BITS = 16


def _missing(df: DataFrame, c: str) -> F.Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def drop_na(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) in any listed column; default all columns."""
    cols = columns or df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | _missing(df, c)
    return df.where(~cond)


def fill_zero(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null or NaN becomes 0 in the listed numeric columns (default all numeric)."""
    cols = set(columns or numeric_columns(df))
    return df.select(*[F.when(_missing(df, c), F.lit(0).cast(df.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def _clean(df: DataFrame, c: str) -> F.Column:
    return F.when(_missing(df, c), None).otherwise(F.col(c).cast("double"))


def fit_fill(df: DataFrame, columns: list[str], how: str = "mean") -> dict[str, float | None]:
    """Column means or exact medians over non-null values."""
    if how != "mean":
        return {c: q[0] for c, q in exact_quantiles(df, {c: _clean(df, c) for c in columns}, [0.5]).items()}
    row = df.agg(*[F.avg(_clean(df, c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls and NaN with fitted values; filled columns become double."""
    return df.select(*[F.coalesce(_clean(df, c), F.lit(values[c]).cast("double")).alias(c)
                       if c in values else F.col(c) for c in df.columns])


def fill_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls replaced by the column mean of the whole table."""
    return fill_with(df, fit_fill(df, columns, "mean"))


def fill_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls replaced by the exact column median."""
    return fill_with(df, fit_fill(df, columns, "median"))


def feature_cross(df: DataFrame, a: str, b: str, op: str = "*", name: str | None = None) -> DataFrame:
    """Add ``a*b`` or ``a/b``: one null side counts as 0, two nulls give null, x/0 gives null."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    both_null = x.isNull() & y.isNull()
    x0, y0 = F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
    if op == "*":
        v = x0 * y0
    elif op == "/":
        v = F.when(y0 == 0, None).otherwise(x0 / y0)
    else:
        raise ValueError("operator must be '*' or '/'")
    return df.withColumn(name or f"{a}{op}{b}", F.when(both_null, None).otherwise(v))


def fit_min_max(df: DataFrame, columns: list[str]) -> DataFrame:
    """One statistics row: ``<c>_min`` and ``<c>_range`` per column."""
    aggs = []
    for c in columns:
        v = _clean(df, c)
        aggs += [F.min(v).alias(f"{c}_min"), (F.max(v) - F.min(v)).alias(f"{c}_range")]
    return df.agg(*aggs)


def apply_min_max(df: DataFrame, stats: DataFrame | dict, columns: list[str],
                  constant_value: float | None = None) -> DataFrame:
    """Scale with stored min and range; a zero range gives ``constant_value``."""
    s = stats if isinstance(stats, dict) else stats.first().asDict()
    out = []
    for c in df.columns:
        if c in columns:
            lo, rng = s[f"{c}_min"], s[f"{c}_range"]
            v = _clean(df, c)
            if rng is None:
                scaled = F.lit(None).cast("double")
            elif rng == 0:
                scaled = F.when(v.isNull(), None).otherwise(F.lit(constant_value).cast("double"))
            else:
                scaled = (v - F.lit(lo)) / F.lit(rng)
            out.append(scaled.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fit_vector_stats(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """Mean, min and range of each column over non-null, non-NaN values (one pass)."""
    aggs = []
    for c in columns:
        v = _clean(df, c)
        aggs += [F.avg(v).alias(f"{c}_mean"), F.min(v).alias(f"{c}_min"),
                 (F.max(v) - F.min(v)).alias(f"{c}_range")]
    row = df.agg(*aggs).first().asDict()
    return {k: [row[f"{c}_{k}"] for c in columns] for k in ("mean", "min", "range")}


def scaled_vector(columns: list[str], stats: dict[str, list],
                  constant_value: float = 0.0) -> F.Column:
    """Columns as one array: NaN to null, nulls to the fitted mean, then min-max scaled.

    A zero range scales to ``constant_value``; a column with no fitted values
    stays null.  Statistics enter as literal arrays, keeping the expression
    one compact lambda however many columns there are.
    """
    def lit_array(values):
        return F.array(*[F.lit(None if v is None else float(v)).cast("double") for v in values])

    arr = F.array(*[F.col(c).cast("double") for c in columns])
    mean, lo, rng = lit_array(stats["mean"]), lit_array(stats["min"]), lit_array(stats["range"])

    def scale(x: F.Column, i: F.Column) -> F.Column:
        filled = F.coalesce(F.when(~F.isnan(x), x), mean[i])
        return F.when(rng[i] == 0, F.lit(constant_value)).otherwise((filled - lo[i]) / rng[i])

    return F.transform(arr, scale)


def min_max_scale(df: DataFrame, columns: list[str], fit: DataFrame | None = None,
                  constant_value: float | None = None) -> tuple[DataFrame, DataFrame]:
    """``(x - min) / (max - min)`` with statistics of ``fit`` (default the table itself)."""
    stats = fit_min_max(fit if fit is not None else df, columns)
    return apply_min_max(df, stats, columns, constant_value), stats


def standardize(df: DataFrame, methods: dict[str, str], fit: DataFrame | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Scale each column by its method (``z`` or ``min_max``); report mean, std, median.

    Returns ``(scaled, report)``; the report has one row per scaled column.
    """
    src = fit if fit is not None else df
    cols = list(methods)
    aggs = []
    for c in cols:
        v = _clean(src, c)
        aggs += [F.avg(v).alias(f"{c}_mean"), F.stddev_samp(v).alias(f"{c}_std"),
                 F.min(v).alias(f"{c}_min"),
                 (F.max(v) - F.min(v)).alias(f"{c}_range")]
    s = src.agg(*aggs).first().asDict()
    medians = fit_fill(src, cols, "median")
    out = []
    for c in df.columns:
        if c not in methods:
            out.append(F.col(c))
            continue
        v = _clean(df, c)
        if methods[c] == "z":
            sd = s[f"{c}_std"]
            scaled = (F.lit(None).cast("double") if not sd
                      else (v - F.lit(s[f"{c}_mean"])) / F.lit(sd))
        elif methods[c] == "min_max":
            rng = s[f"{c}_range"]
            scaled = (F.lit(None).cast("double") if not rng
                      else (v - F.lit(s[f"{c}_min"])) / F.lit(rng))
        else:
            raise ValueError(f"unknown method {methods[c]!r}")
        out.append(scaled.alias(c))
    report = df.sparkSession.createDataFrame(
        [(c, methods[c], s[f"{c}_mean"], s[f"{c}_std"], medians[c]) for c in cols],
        "column string, method string, mean double, std double, median double")
    return df.select(*out), report


def fit_vocabulary(df: DataFrame, column: str, limit: int = MAX_VOCABULARY) -> list[str]:
    """Distinct non-null values as stored, in code-point order; bounded by ``limit``."""
    vals = [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct()
            .limit(limit + 1).collect()]
    if len(vals) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(str(v) for v in vals)


def _value_columns(column: str, vocabulary: list[str], case_sensitive: bool) -> dict[str, str]:
    """The name ``<column>_<value>`` of each value's column.

    A session that ignores case can't store names that differ only in case.  There
    the last such value in code-point order (the lower-case one) has the plain name,
    and the others get a number: ``type_flat``, ``type_FLAT_2``.
    """
    names, taken = {}, set()
    for v in sorted(vocabulary, reverse=True):
        name, n = f"{column}_{v}", 1
        while not case_sensitive and name.lower() in taken:
            n += 1
            name = f"{column}_{v}_{n}"
        taken.add(name.lower())
        names[v] = name
    return names


def one_hot(df: DataFrame, column: str, vocabulary: list[str] | None = None) -> DataFrame:
    """One 0/1 column ``<column>_<value>`` per vocabulary value, source dropped.

    Null, and values missing from a stored vocabulary, give all zeros.  Values that
    differ in case or spaces have columns of their own (see :func:`_value_columns`).
    """
    vocab = vocabulary if vocabulary is not None else fit_vocabulary(df, column)
    c = F.col(column).cast("string")
    names = _value_columns(column, vocab, df.sparkSession.conf.get("spark.sql.caseSensitive") == "true")
    dummies = [F.when(c == F.lit(v), 1).otherwise(0).cast("int").alias(names[v]) for v in vocab]
    return df.select(*[F.col(x) for x in df.columns if x != column], *dummies)


def key_hash(key: str | list[str], seed: int = 0) -> F.Column:
    """A seeded, non-negative 62-bit hash of the row key."""
    keys = [key] if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def random_split(df: DataFrame, key: str | list[str], fraction: float = 0.2,
                 seed: int = 0) -> DataFrame:
    """``split`` = 'test' when the seeded key hash falls below ``fraction``, else 'train'."""
    u = key_hash(key, seed).cast("double") / float(1 << HASH_BITS)
    return df.withColumn("split", F.when(u < fraction, F.lit("test")).otherwise(F.lit("train")))


def class_rank(df: DataFrame, class_col: str, key: str | list[str], seed: int = 0) -> DataFrame:
    """Add ``class_n`` (rows in the class) and ``class_rank`` (0-based rank by key hash).

    Rows are counted per (class, hash bucket); a running sum over the small
    bucket table gives each bucket's offset, and a window over one bucket
    (about ``n / 65536`` rows of a class) ranks rows inside it.  No task ever
    sorts a whole class.
    """
    keys = [key] if isinstance(key, str) else key
    h = key_hash(keys, seed)
    with_h = df.withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.col("_h"), HASH_BITS - BUCKET_BITS).cast("int"))
    counts = with_h.groupBy(class_col, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(class_col).orderBy("_b")
    offsets = counts.select(
        F.col(class_col).alias("_cls"), F.col("_b").alias("_ob"),
        (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(class_col)).alias("class_n"))
    j = with_h.join(offsets, F.col(class_col).eqNullSafe(F.col("_cls"))
                    & (F.col("_b") == F.col("_ob")))
    inner = Window.partitionBy(class_col, "_b").orderBy("_h", *keys)
    return (j.withColumn("class_rank", F.col("_off") + F.row_number().over(inner) - 1)
            .drop("_h", "_b", "_cls", "_ob", "_off"))


def stratified_split(df: DataFrame, class_col: str, key: str | list[str],
                     fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Exactly ``round_half_even(fraction * n)`` rows of each class go to test."""
    ranked = class_rank(df, class_col, key, seed)
    quota = F.bround(F.col("class_n") * F.lit(fraction), 0)
    return (ranked.withColumn("split", F.when(F.col("class_rank") < quota, F.lit("test"))
                              .otherwise(F.lit("train")))
            .drop("class_n", "class_rank"))


def stratified_folds(df: DataFrame, class_col: str, key: str | list[str], k: int = 10,
                     seed: int = 0) -> DataFrame:
    """``fold`` 0..k-1 dealt round-robin by rank within each class."""
    ranked = class_rank(df, class_col, key, seed)
    return ranked.withColumn("fold", (F.col("class_rank") % k).cast("int")).drop(
        "class_n", "class_rank")


# Reference SQL (DuckDB) over the stored tables.
DROP_NA_SQL = """
SELECT user_id, residents, floor_area, dwelling_type FROM customer_profiles
WHERE user_id IS NOT NULL AND residents IS NOT NULL AND floor_area IS NOT NULL
  AND NOT isnan(floor_area) AND dwelling_type IS NOT NULL
"""

FILL_ZERO_SQL = """
SELECT user_id, coalesce(num_ac, 0) AS num_ac, coalesce(num_tv, 0) AS num_tv FROM appliance_counts
"""

FILL_MEAN_SQL = """
SELECT user_id,
       coalesce(floor_area, (SELECT avg(floor_area) FROM customer_profiles)) AS floor_area,
       coalesce(CAST(house_age AS DOUBLE), (SELECT avg(house_age) FROM customer_profiles)) AS house_age
FROM customer_profiles
"""

FILL_MEDIAN_SQL = """
SELECT user_id,
       coalesce(floor_area, (SELECT quantile_cont(floor_area, 0.5) FROM customer_profiles)) AS floor_area,
       coalesce(CAST(house_age AS DOUBLE),
                (SELECT quantile_cont(house_age, 0.5) FROM customer_profiles)) AS house_age
FROM customer_profiles
"""

FEATURE_CROSS_SQL = """
SELECT user_id, floor_area AS a, CAST(working_members AS DOUBLE) AS b,
       CASE WHEN floor_area IS NULL AND working_members IS NULL THEN NULL
            WHEN coalesce(working_members, 0) = 0 THEN NULL
            ELSE coalesce(floor_area, 0) / coalesce(working_members, 0) END AS value
FROM customer_profiles
"""

MIN_MAX_SCALE_SQL = """
WITH s AS (SELECT min(floor_area) AS fmn, max(floor_area) - min(floor_area) AS frg,
                  min(house_age) AS hmn, max(house_age) - min(house_age) AS hrg
           FROM customer_profiles)
SELECT user_id,
       CASE WHEN frg = 0 THEN NULL ELSE (floor_area - fmn) / frg END AS floor_area,
       CASE WHEN hrg = 0 THEN NULL ELSE (house_age - hmn) / hrg END AS house_age
FROM customer_profiles, s
"""

STANDARDIZE_SQL = """
WITH s AS (SELECT avg(floor_area) AS fm, stddev_samp(floor_area) AS fs,
                  avg(house_age) AS hm, stddev_samp(house_age) AS hs FROM customer_profiles)
SELECT user_id,
       CASE WHEN fs IS NULL OR fs = 0 THEN NULL ELSE (floor_area - fm) / fs END AS floor_area,
       CASE WHEN hs IS NULL OR hs = 0 THEN NULL ELSE (house_age - hm) / hs END AS house_age
FROM customer_profiles, s
"""
