"""Churn model: feature matrix, stratified split, scaling, logistic fit, scoring, metrics.

Only small aggregates (class counts, means and deviations, coefficients)
reach the driver; the feature table stays distributed throughout.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from decimal import ROUND_CEILING, Decimal

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.columns import finite_or_zero
from retentio.operators.features import FEATURES
from retentio.operators.ranking import value_stats
from retentio.session import cut_lineage


def prepare_features(df: DataFrame, label: str, cols=FEATURES, key: str = "cust_uid") -> DataFrame:
    """Key, the feature columns as doubles (NULL, NaN, +/-inf -> 0) and ``label`` as int."""
    return df.select(
        key, *[finite_or_zero(F.col(c)).alias(c) for c in cols], F.col(label).cast("int").alias("label")
    )


def class_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) in total, each class within 1 of its share.

    Floors of each class's exact share, then the remaining rows by largest
    remainder, ties to the lower label.
    """
    ts = Decimal(str(test_size))
    n = sum(counts.values())
    total = int((ts * n).to_integral_value(rounding=ROUND_CEILING))
    exact = {c: ts * k for c, k in counts.items()}
    quota = {c: int(math.floor(v)) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[: max(left, 0)]:
        quota[c] += 1
    return quota


#: Leading bits of a hash that name its range. The range that holds a class's boundary
#: has about one row in 65,536 of the class.
RANGE_BITS = 16


def _test_boundaries(hashed: DataFrame, quota: dict[int, int]) -> dict[int, tuple[int, object]]:
    """The hash and key of the last test row of each class that has test rows.

    ``hashed`` has label, hash and key. Rows are counted by range of hashes; only
    those of the range in which a class reaches its quota are put in order."""
    place = F.shiftright("hash", 64 - RANGE_BITS)
    counts = hashed.groupBy("label", place.alias("place")).count()
    upto = F.sum("count").over(Window.partitionBy("label").orderBy("place"))
    wanted = F.lit(None)
    for c, k in quota.items():
        wanted = F.when(F.col("label") == c, F.lit(k)).otherwise(wanted)
    # At most 65,536 rows a class are summed up, and one of each is collected.
    reached = counts.select("label", "place", (upto - F.col("count")).alias("before"), upto.alias("upto"))
    found = {}
    for row in reached.where((F.col("before") < wanted) & (F.col("upto") >= wanted)).collect():
        within = hashed.where((F.col("label") == row["label"]) & (place == row["place"]))
        last = within.orderBy("hash", "key").offset(quota[row["label"]] - row["before"] - 1).first()
        found[row["label"]] = (last["hash"], last["key"])
    return found


def stratified_split(
    df: DataFrame, label: str, test_size: float = 0.3, seed: int = 42, key: str = "cust_uid"
) -> DataFrame:
    """Adds ``split`` (``train`` or ``test``), keeping class proportions.

    Rows of each class are ordered by a seeded 64-bit hash of the key (then
    the key), and the first quota rows of each class form the test set. The
    order depends only on seed and key, so the split is the same however the
    data is partitioned. ``key`` must be unique and ``df`` stored: it is read
    for the counts and for the boundary of each class, but its rows never move.
    """
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}
    quota = {c: k for c, k in class_quotas(counts, test_size).items() if k}
    mark = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.select(F.col(label).alias("label"), mark.alias("hash"), F.col(key).alias("key"))
    test = F.lit(False)
    for c, (last, last_key) in _test_boundaries(hashed, quota).items():
        first = (mark < last) | ((mark == last) & (F.col(key) <= F.lit(last_key)))
        test = F.when(F.col(label) == c, first).otherwise(test)
    return df.withColumn("split", F.when(test, "test").otherwise("train"))


@dataclass
class Scaler:
    """Training means and population standard deviations of the feature columns."""

    cols: list[str]
    means: dict[str, float]
    sds: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """z = (x - mean) / sd; a column with sd 0 is only centred."""
        z = []
        for c in self.cols:
            centred = F.col(c) - F.lit(self.means[c])
            sd = self.sds[c]
            z.append((centred / F.lit(sd) if sd and sd > 0 else centred).alias(c))
        others = [c for c in df.columns if c not in self.cols]
        return df.select(*others, *z)


def _training_stats(train: DataFrame, cols, label: str | None):
    """Means, population deviations and class counts in one aggregate (one small row)."""
    aggs = [F.avg(c).alias(f"mu_{c}") for c in cols] + [F.stddev_pop(c).alias(f"sd_{c}") for c in cols]
    if label is not None:
        aggs += [F.count_if(F.col(label) == k).alias(f"n_{k}") for k in (0, 1)]
    return train.agg(*aggs).first().asDict()


def fit_scaler(train: DataFrame, cols=FEATURES) -> Scaler:
    """Means and population deviations of ``cols`` over ``train`` (one aggregate)."""
    row = _training_stats(train, cols, None)
    return Scaler(list(cols), {c: row[f"mu_{c}"] or 0.0 for c in cols}, {c: row[f"sd_{c}"] or 0.0 for c in cols})


@dataclass
class ChurnModel:
    scaler: Scaler
    model: LogisticRegressionModel
    cols: list[str] = field(default_factory=lambda: list(FEATURES))

    def coefficients(self, spark) -> DataFrame:
        rows = [(c, float(w)) for c, w in zip(self.cols, self.model.coefficients.toArray())]
        rows.append(("intercept", float(self.model.intercept)))
        return spark.createDataFrame(rows, "term string, coef double")


def fit_churn_model(
    train: DataFrame,
    label: str = "label",
    cols=FEATURES,
    C: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-7,
    rows_per_task: int = 200_000,
) -> ChurnModel:
    """Class-balanced L2 logistic regression on standardized features.

    Minimises 0.5 |w|^2 + C sum_i c_i logloss_i with an unpenalised
    intercept. MLlib minimises the weighted mean loss plus regParam/2 |w|^2;
    with balanced weights the weights sum to n, so regParam = 1 / (C n).
    ``standardization`` is off because the inputs are already z-scores.
    """
    row = _training_stats(train, cols, label)
    scaler = Scaler(
        list(cols), {c: row[f"mu_{c}"] or 0.0 for c in cols}, {c: row[f"sd_{c}"] or 0.0 for c in cols}
    )
    n0, n1 = row["n_0"], row["n_1"]
    n = n0 + n1
    weight = F.when(F.col(label) == 1, F.lit(n / (2 * n1) if n1 else 0.0)).otherwise(
        F.lit(n / (2 * n0) if n0 else 0.0)
    )
    weighted = scaler.transform(train.select(label, *cols)).select(label, *cols, weight.alias("weight"))
    # Every optimizer iteration is one pass over the training set: size the
    # partitions by rows so small sets do not pay for many near-empty tasks.
    parts = max(1, math.ceil(n / rows_per_task))
    assembled = VectorAssembler(inputCols=list(cols), outputCol="features").transform(
        weighted.repartition(parts)
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        weightCol="weight",
        regParam=1.0 / (C * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    # The optimizer passes over the set once per iteration: keep it in
    # executor memory (spilling to disk) for the duration of the fit.
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = lr.fit(assembled)
    finally:
        assembled.unpersist()
    return ChurnModel(scaler, model, list(cols))


def predict_churn(model: ChurnModel, df: DataFrame, label: str | None = "label", threshold: float = 0.5) -> DataFrame:
    """churn_prob, churn_pred_0_1 (1 when prob >= threshold) and, with a label, churn_true."""
    z = model.scaler.transform(df)
    assembled = VectorAssembler(inputCols=model.cols, outputCol="features").transform(z)
    scored = model.model.transform(assembled)
    prob = vector_to_array("probability")[1]
    cols = [
        "cust_uid",
        prob.alias("churn_prob"),
        F.when(prob >= threshold, F.lit(1)).otherwise(F.lit(0)).alias("churn_pred_0_1"),
    ]
    if label is not None:
        cols.append(F.col(label).cast("int").alias("churn_true"))
    return scored.select(*cols)


def roc_auc(predictions: DataFrame, score: str = "churn_prob", label: str = "churn_true") -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked right, ties half.

    Per distinct score, the negatives strictly below it come from the
    prefix-sum ranking helper, so no pair list and no single-partition sort.
    """
    pos = (F.col(label) == 1).cast("long")
    neg = (F.col(label) == 0).cast("long")
    stats = value_stats(predictions, score, weights={"p": pos, "n": neg})
    per_value = stats.select(
        (F.col("_w_p") * (F.col("_wle_n") - F.col("_w_n"))).cast("double").alias("_below"),
        (F.col("_w_p") * F.col("_w_n")).cast("double").alias("_tied"),
        "_wn_p",
        "_wn_n",
    )
    # Class totals ride along on every value row: one aggregate, no join.
    both = per_value.agg(
        (F.sum("_below") + F.lit(0.5) * F.sum("_tied")).alias("_wins"),
        F.coalesce(F.max("_wn_p"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.max("_wn_n"), F.lit(0)).cast("bigint").alias("n_neg"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")),
    )
    return both.select(auc.alias("auc"), "n_pos", "n_neg")


def confusion_matrix(predictions: DataFrame, label: str = "churn_true", pred: str = "churn_pred_0_1") -> DataFrame:
    """Counts per (true_label, pred_label) over the 2 x 2 grid, empty cells as 0."""
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(t, p) for t in (0, 1) for p in (0, 1)], "true_label int, pred_label int")
    counts = predictions.groupBy(
        F.col(label).cast("int").alias("true_label"), F.col(pred).cast("int").alias("pred_label")
    ).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["true_label", "pred_label"], "left").select(
        "true_label", "pred_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def classification_report(predictions: DataFrame, label: str = "churn_true", pred: str = "churn_pred_0_1") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    An undefined ratio is 0. Built from the four confusion counts.
    """
    cm = confusion_matrix(predictions, label, pred)
    c = cm.agg(
        *[
            F.sum(F.when((F.col("true_label") == t) & (F.col("pred_label") == p), F.col("n"))).alias(
                f"c{t}{p}"
            )
            for t in (0, 1)
            for p in (0, 1)
        ]
    )

    def ratio(a, b):
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    c00, c01, c10, c11 = (F.col(x) for x in ("c00", "c01", "c10", "c11"))
    n = c00 + c01 + c10 + c11
    s0, s1 = c00 + c01, c10 + c11
    p0, r0 = ratio(c00, c00 + c10), ratio(c00, s0)
    p1, r1 = ratio(c11, c11 + c01), ratio(c11, s1)
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        ratio(c00 + c11, n).alias("acc"), n.alias("n"),
    )

    def weighted(a, b):
        return F.when(F.col("n") > 0, (F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / F.col("n")).otherwise(
            F.lit(0.0)
        )

    def row(name, p, r, f, sup):
        return F.struct(
            F.lit(name).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            sup.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2,
            F.col("n"),
        ),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("n")),
    )
    out = m.select(F.explode(rows).alias("r")).select("r.*")
    return out.select(
        "label",
        F.col("precision").cast("double").alias("precision"),
        F.col("recall").cast("double").alias("recall"),
        F.col("f1").cast("double").alias("f1"),
        F.col("support").cast("bigint").alias("support"),
    )


@dataclass
class TrainingResult:
    """A model and its stored held-out predictions; metrics are computed when asked for."""

    model: ChurnModel
    predictions: DataFrame
    table: DataFrame | None = None

    @property
    def auc(self) -> DataFrame:
        return roc_auc(self.predictions)

    @property
    def report(self) -> DataFrame:
        return classification_report(self.predictions)

    @property
    def confusion(self) -> DataFrame:
        return confusion_matrix(self.predictions)


def train_churn(
    table: DataFrame,
    label: str,
    *,
    test_size: float = 0.3,
    seed: int = 42,
    C: float = 1.0,
    max_iter: int = 1000,
) -> TrainingResult:
    """Clean, split, scale, fit on the training part and score the held-out part only."""
    prepared = cut_lineage(prepare_features(table, label))
    split = stratified_split(prepared, "label", test_size, seed)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    model = fit_churn_model(train, "label", C=C, max_iter=max_iter)
    stored = cut_lineage(predict_churn(model, test, "label"))
    return TrainingResult(model, stored.orderBy(F.col("churn_prob").desc(), "cust_uid"), table)
