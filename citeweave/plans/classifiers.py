"""Link classifiers: the content job, the graph job (as classically run and on a
held-out fold), single-model alternatives, a journal rule, and batch scoring of
submitted pairs.

Feature tables are written before training, so the model, the fold and the
scored rows all read the same materialised rows and the lineage is cut before
the iterative fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import metrics, models
from citeweave.operators import pairs as P
from citeweave.plans.features import (CLASSIFIER_GRAPH_FEATURES, CONTENT_FEATURES, content_features,
                                      graph_feature_tables, graph_features_with)
from citeweave.plans.inputs import CLEAN_PAIRS_CTE, CURRENT_PAPERS_CTE, Inputs
from citeweave.plans.text import title_vectors_w2v
from citeweave.sources.sinks import write_run_record, write_table

CONTENT_TREES = 3
GRAPH_TREES = 10
SEED = 18


def kept_pairs(pairs: DataFrame, dated: DataFrame) -> DataFrame:
    """Pairs whose two ids are current papers with a non-null year."""
    ids = dated.select("paper_id")
    k = pairs.join(ids.select(F.col("paper_id").alias("id1")), "id1", "left_semi")
    return k.join(ids.select(F.col("paper_id").alias("id2")), "id2", "left_semi")


def _record(spark: SparkSession, path: str, predictions: DataFrame, extra: dict) -> dict:
    s = metrics.classification_scores(predictions).first().asDict()
    rec = {**extra, **s}
    write_run_record(spark, path, rec)
    return rec


def content_link_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content job: text and metadata features, a 3-tree random forest fitted on
    a random 40% fold, predictions on the other 60%.

    Writes the predictions and a run record with the number of pairs dropped for
    a missing endpoint or year, fold sizes and the weighted F1."""
    inp = Inputs(spark, tables_dir)
    kept = kept_pairs(inp.clean_pairs, inp.dated)
    feats = models.assemble_features(content_features(kept, inp.current), CONTENT_FEATURES)
    feats = P.random_split(feats.select("id1", "id2", "label", "features"), 0.4, seed=SEED)
    feats = write_table(feats, inp.out("content_link_features"))
    train = feats.filter(F.col("fold") == "train")
    test = feats.filter(F.col("fold") == "test")
    _, pred = models.random_forest_classify(train, test, num_trees=CONTENT_TREES, seed=SEED)
    out = write_table(pred.select("id1", "id2", "label", "prediction"), inp.out("content_link_predictions"))
    dropped = inp.clean_pairs.count() - feats.count()
    _record(spark, inp.out("content_link_run"), out, {"dropped_pairs": dropped, "train_pairs": train.count()})
    return out


def content_link_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the content job's held-out predictions."""
    return metrics.classification_scores(content_link_classifier(spark, tables_dir))


def graph_tables(inp: Inputs, graph_pairs: DataFrame, name: str) -> dict[str, DataFrame]:
    """Written per-paper inputs of the graph features: title word vectors, TF-IDF,
    neighbour multiplicities, in-degrees and years."""
    tables = graph_feature_tables(inp.current, graph_pairs, title_vectors=title_vectors_w2v(inp))
    return {k: (v if k == "title_vectors" else write_table(v, inp.out(f"{name}_{k}"))) for k, v in tables.items()}


def graph_feature_arrays(pairs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """L1-scaled graph feature arrays of ``pairs``, in the classifier's order."""
    feats = graph_features_with(pairs, tables)
    return models.normalize_rows(models.assemble_features(feats, CLASSIFIER_GRAPH_FEATURES))


def _graph_model(inp: Inputs, train_pairs: DataFrame, graph_pairs: DataFrame, name: str):
    """Fit the graph job's 10-tree forest on L1-scaled graph features of ``train_pairs``."""
    tables = graph_tables(inp, graph_pairs, name)
    feats = graph_feature_arrays(train_pairs, tables)
    feats = write_table(feats.select("id1", "id2", "label", "features"), inp.out(f"{name}_features"))
    model = models.fit_random_forest(feats, num_trees=GRAPH_TREES, seed=SEED)
    return model, feats, tables


def graph_link_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph job as classically run: graph and model from all clean pairs,
    predictions on those same pairs.  Writes predictions and a run record."""
    inp = Inputs(spark, tables_dir)
    kept = kept_pairs(inp.clean_pairs, inp.dated)
    model, feats, _ = _graph_model(inp, kept, inp.clean_pairs, "graph_link")
    pred = models.predict(model, feats)
    out = write_table(pred.select("id1", "id2", "label", "prediction"), inp.out("graph_link_predictions"))
    dropped = inp.clean_pairs.count() - feats.count()
    _record(spark, inp.out("graph_link_run"), out, {"dropped_pairs": dropped})
    return out


def graph_link_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 and accuracy of the graph job's predictions."""
    return metrics.classification_scores(graph_link_classifier(spark, tables_dir))


def graph_link_holdout_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph job on a keyed 40/60 split: graph and forest from the training fold
    only, predictions on the held-out fold."""
    inp = Inputs(spark, tables_dir)
    folded = write_table(P.keyed_split(kept_pairs(inp.clean_pairs, inp.dated), seed=SEED),
                         inp.out("graph_holdout_folds"))
    train = folded.filter(F.col("fold") == "train").select("id1", "id2", "label")
    test = folded.filter(F.col("fold") == "test").select("id1", "id2", "label")
    train_all = P.keyed_split(inp.clean_pairs, seed=SEED).filter(F.col("fold") == "train")
    model, _, tables = _graph_model(inp, train, train_all, "graph_holdout")
    test_feats = graph_feature_arrays(test, tables)
    pred = models.predict(model, test_feats)
    out = write_table(pred.select("id1", "id2", "label", "prediction"), inp.out("graph_holdout_predictions"))
    dropped = inp.clean_pairs.count() - folded.count()
    _record(spark, inp.out("graph_holdout_run"), out, {"dropped_pairs": dropped, "train_pairs": train.count()})
    return out


def score_query_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score distinct submitted pairs between dated current papers with the graph
    model trained on all clean pairs.  Writes and returns the scores."""
    inp = Inputs(spark, tables_dir)
    model, tables = scoring_model(inp)
    return write_table(score_pairs(model, tables, inp.pair_queries), inp.out("query_scores"))


def scoring_model(inp: Inputs, name: str = "score_model"):
    """The graph model trained on all clean pairs, with its feature tables written under ``name``."""
    model, _, tables = _graph_model(inp, kept_pairs(inp.clean_pairs, inp.dated), inp.clean_pairs, name)
    return model, tables


def score_pairs(model, tables: dict[str, DataFrame], queries: DataFrame) -> DataFrame:
    """(id1, id2, probability, prediction) for the distinct pairs of ``queries`` with
    two different dated current papers."""
    pairs = queries.select("id1", "id2").distinct().filter(F.col("id1") != F.col("id2"))
    dated = tables["years"].filter(F.col("year").isNotNull())
    pairs = kept_pairs(pairs, dated).withColumn("label", F.lit(None).cast("int"))
    feats = graph_feature_arrays(pairs, tables)
    pred = models.predict(model, feats, keep=["id1", "id2"])
    return pred.select("id1", "id2", "probability",
                       F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"))


def _content_folds(inp: Inputs) -> DataFrame:
    feats = content_features(inp.clean_pairs, inp.current).filter(F.col("year_gap").isNotNull())
    feats = P.keyed_split(models.assemble_features(feats, CONTENT_FEATURES), seed=SEED)
    return feats.select("id1", "id2", "label", "features", "fold")


def tree_link_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decision tree (depth 5) on content features, keyed 40/60 split."""
    inp = Inputs(spark, tables_dir)
    feats = write_table(_content_folds(inp), inp.out("tree_link_features"))
    _, pred = models.decision_tree_classify(feats.filter(F.col("fold") == "train"),
                                            feats.filter(F.col("fold") == "test"), seed=SEED)
    return pred.select("id1", "id2", "label", "prediction")


def svm_link_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A linear SVM (10 iterations, L2 0.1) on content features, keyed 40/60 split.
    Writes a run record with the five coefficients and the intercept."""
    inp = Inputs(spark, tables_dir)
    feats = write_table(_content_folds(inp), inp.out("svm_link_features"))
    model, pred = models.linear_svc_classify(feats.filter(F.col("fold") == "train"),
                                             feats.filter(F.col("fold") == "test"))
    write_run_record(spark, inp.out("svm_link_run"), {
        "coefficients": dict(zip(CONTENT_FEATURES, [float(c) for c in model.coefficients])),
        "intercept": float(model.intercept),
    })
    return pred.select("id1", "id2", "label", "margin", "prediction")


def link_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated weighted F1 of four classifiers on the content features, and the
    held-out weighted F1 of the best one, which is saved as ``link_model``.

    Models are compared within the training fold of the keyed 40/60 split only."""
    inp = Inputs(spark, tables_dir)
    feats = write_table(_content_folds(inp), inp.out("link_model_features"))
    train, test = (feats.filter(F.col("fold") == fold) for fold in ("train", "test"))
    scores, best, model = models.cross_validate(train, models.link_classifiers(SEED), seed=SEED)
    model.write().overwrite().save(inp.out("link_model"))
    held_out = metrics.classification_scores(models.predict_classes(model, test)).first().weighted_f1
    rows = [(name, float(f1), name == best, held_out if name == best else None) for name, f1 in scores.items()]
    return spark.createDataFrame(rows, "model string, cv_f1 double, chosen boolean, test_f1 double")


def _journal_rule(inp: Inputs) -> DataFrame:
    ends = P.attach_endpoints(inp.clean_pairs, inp.current, ["journal"])
    return ends.select("label", P.same_journal(F.col("journal1"), F.col("journal2")).alias("prediction"))


def journal_rule_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of 'same journal means citation' over clean pairs."""
    return metrics.classification_scores(_journal_rule(Inputs(spark, tables_dir))).select("pairs", "weighted_f1")


def journal_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of 'same journal means citation' over clean pairs."""
    return metrics.classification_scores(_journal_rule(Inputs(spark, tables_dir))).select("pairs", "accuracy")


# Reference SQL (DuckDB) for the journal rule, over the raw tables as views.
_JOURNAL_RULE = "WITH " + CURRENT_PAPERS_CTE + ", " + CLEAN_PAIRS_CTE + """,
r AS (SELECT p.label,
  CASE WHEN a.journal IS NOT NULL AND a.journal <> '' AND a.journal = b.journal THEN 1 ELSE 0 END AS prediction
  FROM clean_pairs p JOIN current_papers a ON a.paper_id = p.id1 JOIN current_papers b ON b.paper_id = p.id2),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS l1, count(*) FILTER (WHERE label = 0) AS l0,
  count(*) FILTER (WHERE prediction = 1) AS p1, count(*) FILTER (WHERE prediction = 0) AS p0,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM r),
pr AS (SELECT *, CASE WHEN p1 > 0 THEN tp / p1 ELSE 0 END AS pr1, CASE WHEN l1 > 0 THEN tp / l1 ELSE 0 END AS re1,
  CASE WHEN p0 > 0 THEN tn / p0 ELSE 0 END AS pr0, CASE WHEN l0 > 0 THEN tn / l0 ELSE 0 END AS re0 FROM c),
f AS (SELECT *, CASE WHEN pr1 + re1 > 0 THEN 2 * pr1 * re1 / (pr1 + re1) ELSE 0 END AS f1,
  CASE WHEN pr0 + re0 > 0 THEN 2 * pr0 * re0 / (pr0 + re0) ELSE 0 END AS f0 FROM pr)"""

JOURNAL_RULE_WEIGHTED_F1_SQL = _JOURNAL_RULE + """
SELECT n AS pairs, CASE WHEN n > 0 THEN (f1 * l1 + f0 * l0) / n ELSE 0.0 END AS weighted_f1 FROM f"""

JOURNAL_RULE_ACCURACY_SQL = _JOURNAL_RULE + """
SELECT n AS pairs, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy FROM f"""
