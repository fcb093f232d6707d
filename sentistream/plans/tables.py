"""Jobs over a folder of tables: the captured training and test line streams
(``train_lines``, ``test_lines``) and the flat corpus (``tweet_corpus``).

Every function takes a session and the folder and returns a DataFrame; the
ones that persist models or reports write them under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream import CLASSES
from sentistream.functions import text as T
from sentistream.operators import envelopes as E
from sentistream.operators import features as FE
from sentistream.operators import averaged, kmeans, linear, metrics, naive_bayes, svd
from sentistream.operators.relational import with_row_index as index_rows
from sentistream.operators.relational import zip_by_position as zip_rows
from sentistream.operators.scoring import score
from sentistream.plans import training as TR
from sentistream.plans.frontend import LINE_KEEP, RECORD_KEYS, archive_features, line_features, line_records
from sentistream.session import cut_lineage, scratch_path
from sentistream.sources import corpus as C
from sentistream.sources.lines import interval_of, read_corpus, read_lines
from sentistream.streaming.jobs import TrainClassifiers, TrainClusters, update_naive_bayes
from sentistream.streaming.store import ModelStore, read_or_none, write_partitions

TRAIN, TEST, CORPUS = "train_lines", "test_lines", "tweet_corpus"
HORIZON = 80
PINNED_VERSION = 80


def table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _train(spark, d):
    return read_lines(spark, table(d, TRAIN))


# --- decoding ---------------------------------------------------------------

def split_lines(spark: SparkSession, d: str) -> DataFrame:
    """Every captured value split at line feeds, one row per piece."""
    return E.split_lines(_train(spark, d)).select("line_id", "batch_no", F.col("piece_no").cast("int"), "piece")


def parse_envelopes(spark: SparkSession, d: str) -> DataFrame:
    """For every non-blank piece: is it a JSON object, and how many members has it."""
    parsed = E.parse_envelopes(E.split_lines(_train(spark, d)))
    return parsed.select("line_id", "batch_no", F.col("piece_no").cast("int"), "is_envelope", "n_members")


def flatten_records(spark: SparkSession, d: str) -> DataFrame:
    """Every envelope member with its decoded label and text."""
    return E.decode_lines(_train(spark, d)).select(*RECORD_KEYS, "label", "text") \
        .withColumn("piece_no", F.col("piece_no").cast("int"))


def project_labeled_text(spark: SparkSession, d: str) -> DataFrame:
    """Valid records with cleaned and raw text."""
    return E.valid_records(_train(spark, d)).select(*RECORD_KEYS, "label", "text", "raw_text") \
        .withColumn("piece_no", F.col("piece_no").cast("int"))


def quarantine_bad_input(spark: SparkSession, d: str) -> DataFrame:
    """Rejected pieces and records, written aside with their source line, counted per batch and reason."""
    path = scratch_path(spark, "quarantine")
    write_partitions(E.rejects(_train(spark, d)), path, "batch_no")
    return E.reject_counts(spark.read.parquet(path)).select(F.col("batch_no").cast("bigint"), "reason", "n")


def _text_step(step):
    def job(spark: SparkSession, d: str) -> DataFrame:
        recs = E.decode_lines(_train(spark, d))
        return recs.select(*RECORD_KEYS, step(F.col("text")).alias("text")) \
            .withColumn("piece_no", F.col("piece_no").cast("int"))
    job.__doc__ = f"Every record text with one cleaning step applied: {step.__doc__}"
    return job


strip_text = _text_step(T.strip_text)
remove_urls = _text_step(T.remove_urls)
remove_mentions = _text_step(T.remove_mentions)
remove_hash_marks = _text_step(T.remove_hash_marks)
remove_retweet_marks = _text_step(T.remove_retweet_marks)
replace_colons = _text_step(T.replace_colons)
replace_non_word = _text_step(T.replace_non_word)
remove_digits = _text_step(T.remove_digits)
remove_single_letters = _text_step(T.remove_single_letters)
remove_time_suffixes = _text_step(T.remove_time_suffixes)
collapse_spaces = _text_step(T.collapse_spaces)
trim_text = _text_step(T.trim_text)
clean_text = _text_step(T.clean_text)


# --- text features ----------------------------------------------------------

def _keys(df: DataFrame) -> DataFrame:
    return df.withColumn("piece_no", F.col("piece_no").cast("int"))


def tokenize(spark: SparkSession, d: str) -> DataFrame:
    """Word tokens of every valid record's cleaned text."""
    recs = E.valid_records(_train(spark, d))
    return _keys(recs.select(*RECORD_KEYS, T.tokenize(F.col("text")).alias("tokens")))


def stem_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Every valid record's tokens, lower-cased and stemmed, in order."""
    stems = FE.stems_by_record(line_records(spark, table(d, TRAIN)), RECORD_KEYS)
    return _keys(stems.select(*RECORD_KEYS, "stem"))


def stem_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct lower-case token with its stem and number of occurrences."""
    tokens = FE.record_tokens(line_records(spark, table(d, TRAIN)), [])
    return FE.vocabulary(tokens).select("token", "stem", "n")


def extract_terms(spark: SparkSession, d: str) -> DataFrame:
    """Terms (runs of two or more word characters) of every record's stemmed text."""
    stems = FE.stems_by_record(line_records(spark, table(d, TRAIN)), RECORD_KEYS)
    return _keys(stems.select(*RECORD_KEYS, FE.extract_terms(F.col("stem")).alias("terms")))


def remove_stop_terms(spark: SparkSession, d: str) -> DataFrame:
    """Terms without the stop list."""
    stems = FE.stems_by_record(line_records(spark, table(d, TRAIN)), RECORD_KEYS)
    return _keys(stems.select(*RECORD_KEYS, FE.remove_stop_terms(FE.extract_terms(F.col("stem"))).alias("terms")))


def hash_term_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per record and hash bucket, the number of the record's terms in it."""
    tokens = FE.record_tokens(line_records(spark, table(d, TRAIN)), RECORD_KEYS)
    counts = FE.bucket_counts(tokens, FE.vocabulary(tokens), RECORD_KEYS)
    return _keys(counts.select(*RECORD_KEYS, F.inline("counts")))


def l2_normalize(spark: SparkSession, d: str) -> DataFrame:
    """Every valid record's bucket counts scaled to unit length."""
    return _keys(line_features(spark, table(d, TRAIN)).select(*RECORD_KEYS, "features"))


def featurize(spark: SparkSession, d: str) -> DataFrame:
    """Label and feature vector of every valid record, written as a feature table and read back."""
    path = scratch_path(spark, "features")
    line_features(spark, table(d, TRAIN)).drop("_rid").write.parquet(path)
    return _keys(spark.read.parquet(path).select(*RECORD_KEYS, "label", "features"))


# --- ordering ---------------------------------------------------------------

ARRIVAL = ["received_at", "line_id", "piece_no", "rec_key"]


def with_row_index(spark: SparkSession, d: str) -> DataFrame:
    """Valid records numbered 1..n in arrival order."""
    recs = E.valid_records(_train(spark, d)).select(*RECORD_KEYS, "received_at", "label", "text")
    return _keys(index_rows(recs, ARRIVAL).select("row_idx", *RECORD_KEYS, "label", "text"))


def zip_by_position(spark: SparkSession, d: str) -> DataFrame:
    """Labels and stems computed apart, rejoined by their arrival-order index."""
    recs = line_records(spark, table(d, TRAIN))
    side_a = index_rows(recs.select(*RECORD_KEYS, "received_at", "label"), ARRIVAL).select("row_idx", "label")
    stems = FE.stems_by_record(recs, RECORD_KEYS + ["received_at"])
    side_b = index_rows(stems.select(*RECORD_KEYS, "received_at", "stem"), ARRIVAL).select("row_idx", "stem")
    return zip_rows(side_a, side_b)


# --- batches ----------------------------------------------------------------

def _batch_counts(lines: DataFrame, batch: F.Column) -> DataFrame:
    n_lines = lines.groupBy(batch.alias("batch")).agg(F.count(F.lit(1)).alias("n_lines"))
    recs = E.valid_records(lines.withColumn("batch_no", batch))
    n_recs = recs.groupBy(F.col("batch_no").alias("batch")).agg(F.count(F.lit(1)).alias("n_records"))
    return n_lines.join(n_recs, "batch", "left").fillna(0, ["n_records"])


def skip_empty_batches(spark: SparkSession, d: str) -> DataFrame:
    """Batches holding at least one valid record, with their line and record counts."""
    counts = _batch_counts(_train(spark, d), F.col("batch_no"))
    return counts.where(F.col("n_records") > 0).select(F.col("batch").alias("batch_no"), "n_lines", "n_records")


def batch_progress(spark: SparkSession, d: str) -> DataFrame:
    """Non-empty batches numbered in order, with running record counts."""
    batches = skip_empty_batches(spark, d)
    w = Window.orderBy("batch_no")
    seq = F.row_number().over(w).cast("bigint")
    return batches.select("batch_no", seq.alias("seq"),
                          F.sum("n_records").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                          .cast("bigint").alias("rows_seen")) \
        .withColumn("seq_mod_1520", F.pmod(F.col("seq"), F.lit(kmeans.DRIFT_PERIOD)).cast("bigint"))


def micro_batches(spark: SparkSession, d: str) -> DataFrame:
    """Lines and valid records per 5- and 15-second processing-time interval."""
    lines = _train(spark, d)
    parts = [_batch_counts(lines, interval_of(F.col("received_at"), s)).withColumn("interval_s", F.lit(s))
             for s in (5, 15)]
    return parts[0].unionByName(parts[1]).select("interval_s", "batch", "n_lines", "n_records")


# --- classifiers ------------------------------------------------------------

def nb_update(spark: SparkSession, d: str) -> DataFrame:
    """Naive Bayes sums and class counts over every valid training record, saved interval by interval and read back."""
    store = ModelStore(spark, scratch_path(spark, "naive_bayes"))
    update_naive_bayes(store, line_features(spark, table(d, TRAIN)))
    return store.load_nb().select("label", "idx", "total")


def nb_predict(spark: SparkSession, d: str) -> DataFrame:
    """Naive Bayes, trained on the training stream, on every valid test record."""
    model = cut_lineage(naive_bayes.train(line_features(spark, table(d, TRAIN))))
    test = line_features(spark, table(d, TEST))
    preds = score(test, LINE_KEEP, nb=naive_bayes.scorer(model))
    return _keys(preds.select(*RECORD_KEYS, "label", "prediction"))


def daily_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Messages of the corpus per UTC day, and how many of them naive Bayes, trained on the training stream, finds positive.

    Rows of the same id, time and text are one message; the corpus's own labels are not used.
    """
    model = cut_lineage(naive_bayes.train(line_features(spark, table(d, TRAIN))))
    messages = read_corpus(spark, table(d, CORPUS)).where("text IS NOT NULL").select("tweet_id", "posted_at", "text").distinct()
    cleaned = FE.with_record_id(cut_lineage(messages).select("tweet_id", "posted_at", T.clean_text(F.col("text")).alias("text")))
    keep = ["tweet_id", "posted_at"]
    path = scratch_path(spark, "daily_sentiment")
    score(FE.featurize(cleaned, keep), keep, nb=naive_bayes.scorer(model)).select(*keep, "prediction").write.parquet(path)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / 86400).cast("int"))
    return spark.read.parquet(path).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == CLASSES[1]).alias("n_positive"))


def _linear_weights(spark, d, model):
    trained = TR.train_lines(spark, table(d, TRAIN))
    return trained.weights().where(F.col("model") == model).select("idx", "weight")


def sgd_update(spark: SparkSession, d: str) -> DataFrame:
    """SGD (modified Huber, L2) weights after the whole training stream."""
    return _linear_weights(spark, d, "sgd")


def perceptron_update(spark: SparkSession, d: str) -> DataFrame:
    """Perceptron weights after the whole training stream."""
    return _linear_weights(spark, d, "perceptron")


def pa_update(spark: SparkSession, d: str) -> DataFrame:
    """Passive-aggressive weights after the whole training stream."""
    return _linear_weights(spark, d, "pa")


def _saved_store(spark: SparkSession, d: str) -> ModelStore:
    """Train all four classifiers over the training table, one saved version per non-empty batch."""
    store = ModelStore(spark, scratch_path(spark, "models"))
    TrainClassifiers(store)(_train(spark, d), 0)
    return store


def train_all_models(spark: SparkSession, d: str) -> DataFrame:
    """Batches, records and nonzero weights of the four models saved together."""
    store = _saved_store(spark, d)
    newest = store.newest()
    nb_n = store.load_nb().where((F.col("idx") >= 0) & (F.col("total") != 0)).count()
    lin = {r["model"]: r["n"] for r in store.load_linear().groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [("nb", nb_n)] + [(m, lin.get(m, 0)) for m in linear.MODELS]
    batches, records = (newest["version"], newest["rows_seen"]) if newest else (0, 0)
    return spark.createDataFrame([(m, int(batches), int(records), int(n)) for m, n in rows],
                                 "model string, batches bigint, records bigint, n_weights bigint")


def linear_predict(spark: SparkSession, d: str) -> DataFrame:
    """Predictions of the three linear models on every valid test record."""
    trained = TR.train_lines(spark, table(d, TRAIN))
    preds = TR.test_predictions(spark, trained, table(d, TEST), models=linear.MODELS)
    return _keys(preds.select("model", *RECORD_KEYS, "label", "prediction"))


def save_model(spark: SparkSession, d: str) -> DataFrame:
    """The saved naive Bayes versions, read back from storage."""
    store = _saved_store(spark, d)
    return store.versions().select("version", "batch_no", "rows_seen", "n_neg", "n_pos", "mass")


def load_model(spark: SparkSession, d: str) -> DataFrame:
    """Class statistics of the newest complete saved naive Bayes version."""
    store = _saved_store(spark, d)
    return nb_class_stats(store.load_nb())


def nb_class_stats(model: DataFrame) -> DataFrame:
    return model.groupBy("label").agg(
        F.sum(F.when(F.col("idx") == naive_bayes.COUNT_IDX, F.col("total"))).cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(F.col("idx") >= 0, F.col("total"))), F.lit(0.0)).alias("total"),
        F.count_if((F.col("idx") >= 0) & (F.col("total") != 0)).alias("n_buckets"))


def score_pinned_version(spark: SparkSession, d: str) -> DataFrame:
    """Confusion counts on the test stream of the naive Bayes version saved after 80 batches."""
    store = _saved_store(spark, d)
    model = cut_lineage(store.load_nb(upto=PINNED_VERSION))
    preds = score(line_features(spark, table(d, TEST)), LINE_KEEP, nb=naive_bayes.scorer(model))
    return metrics.confusion_long(metrics.confusion_wide(preds, []), [])


def upsert_model_state(spark: SparkSession, d: str, n_rounds: int = 4) -> DataFrame:
    """Naive Bayes state built by keyed merges of batch sums, with repeats skipped."""
    from sentistream.streaming.state import KeyedState

    feats = cut_lineage(line_features(spark, table(d, TRAIN)))
    sums = cut_lineage(naive_bayes.nb_sums(feats, ["batch_no"]))
    state = KeyedState(spark, scratch_path(spark, "nb_state"), keys=["label", "idx"], value="total")
    bounds = sorted(set(sums.select(F.percentile_approx("batch_no", [i / n_rounds for i in range(1, n_rounds)]))
                        .first()[0])) if n_rounds > 1 else []
    edges = [None] + bounds + [None]
    rounds = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("batch_no") > lo)
        if hi is not None:
            cond = cond & (F.col("batch_no") <= hi)
        rounds.append(sums.where(cond))
    for i, part in enumerate(rounds):
        state.merge(part, batch_col="batch_no")
        if i == 0:
            state.merge(part, batch_col="batch_no")  # a repeated delivery changes nothing
    merged = state.read()
    return naive_bayes.merge(merged.select("label", "idx", "total")).select("label", "idx", "total")


def top_stems_by_class(spark: SparkSession, d: str, k: int = 20, min_count: int = 5) -> DataFrame:
    """The stems that most separate the two sentiments under naive Bayes trained on
    the training stream: per class, the top ``k`` by log-probability ratio."""
    tokens = FE.record_tokens(line_records(spark, table(d, TRAIN)), LINE_KEEP)
    vocab = FE.vocabulary(tokens)
    model = cut_lineage(naive_bayes.train(cut_lineage(FE.vectors(tokens, vocab, LINE_KEEP))))
    return naive_bayes.indicative_terms(model, vocab.select("stem", "idx", "n"), k, min_count)


def batch_train_classifiers(spark: SparkSession, d: str) -> DataFrame:
    """The four models trained on the corpus with posting days as batches, saved as a version that streams can start from."""
    trained, _ = TR.corpus_trained(spark, table(d, CORPUS), holdout=False)
    store = ModelStore(spark, scratch_path(spark, "corpus_models"))
    store.start_from(trained.nb, trained.weights(), trained.records)
    return TR.model_rows(store.load_nb(), store.load_linear())


def train_linear_averaged(spark: SparkSession, d: str) -> DataFrame:
    """Weights of the linear models trained on the corpus by averaged steps, posting days as batches; idx -1 is the intercept."""
    feats = TR.number_batches(cut_lineage(TR.corpus_days(spark, table(d, CORPUS))), "day")
    trained = averaged.fold(feats, scratch_path(spark, "averaged"))
    return linear.load(None, trained.deltas, trained.meta).where(F.round("weight", 12) != 0).select("model", "idx", "weight")


def holdout_nb_confusion(spark: SparkSession, d: str) -> DataFrame:
    """Naive Bayes trained on the corpus, confusion counts on held-out messages."""
    from sentistream.plans.holdout import nb_confusion
    return nb_confusion(spark, table(d, CORPUS))


def holdout_evaluate_classifiers(spark: SparkSession, d: str) -> DataFrame:
    """All four corpus-trained models compared on held-out messages."""
    return TR.holdout_scores(spark, table(d, CORPUS))


def load_corpus_records(spark: SparkSession, d: str) -> DataFrame:
    """Corpus rows by validation status; rejected rows are written aside."""
    statused = C.with_status(read_corpus(spark, table(d, CORPUS)))
    path = scratch_path(spark, "corpus_quarantine")
    statused.where(F.col("status") != C.OK).write.parquet(path)
    return C.status_counts(statused).select("status", "n", "ids")


# --- evaluation -------------------------------------------------------------

def _nb_test_wide(spark, d) -> DataFrame:
    model = cut_lineage(naive_bayes.train(line_features(spark, table(d, TRAIN))))
    preds = score(line_features(spark, table(d, TEST)), LINE_KEEP, nb=naive_bayes.scorer(model))
    return cut_lineage(metrics.confusion_wide(preds, ["batch_no"]))


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Naive Bayes confusion counts per test batch."""
    return metrics.confusion_long(_nb_test_wide(spark, d), ["batch_no"])


def _nb_metric(name):
    def job(spark: SparkSession, d: str) -> DataFrame:
        wide = _nb_test_wide(spark, d)
        return wide.select("batch_no", metrics.macro_metrics(wide)[name].alias(name))
    job.__doc__ = f"Naive Bayes {name} per test batch."
    return job


macro_precision = _nb_metric("precision")
macro_recall = _nb_metric("recall")
macro_f1 = _nb_metric("f1")
accuracy = _nb_metric("accuracy")


def cumulative_confusion(spark: SparkSession, d: str) -> DataFrame:
    """Running naive Bayes confusion counts over the test batches."""
    wide = _nb_test_wide(spark, d).withColumn("_one", F.lit(1))
    running = metrics.cumulative(wide, ["_one"], "batch_no")
    return metrics.confusion_long(running, ["batch_no"])


def _all_models_wide(spark, d) -> DataFrame:
    trained = TR.train_lines(spark, table(d, TRAIN))
    preds = TR.test_predictions(spark, trained, table(d, TEST))
    return cut_lineage(TR.batch_confusion(preds))


def batch_report(spark: SparkSession, d: str) -> DataFrame:
    """Macro precision, recall, F1 and accuracy per model and test batch."""
    return TR.batch_report(_all_models_wide(spark, d))


def final_report(spark: SparkSession, d: str) -> DataFrame:
    """Class-0 precision, recall, F1 and accuracy per model over the whole test stream."""
    return TR.final_report(_all_models_wide(spark, d), ["model"])


def report_at_batch(spark: SparkSession, d: str, horizon: int = HORIZON) -> DataFrame:
    """The cumulative class-0 report as of the 80th non-empty test batch."""
    wide = _all_models_wide(spark, d)
    batches = wide.select("batch_no").distinct()
    ranked = batches.select("batch_no", F.row_number().over(Window.orderBy("batch_no")).alias("rank"))
    at = ranked.where(F.col("rank") == horizon).select("batch_no")
    upto = wide.join(F.broadcast(at.withColumnRenamed("batch_no", "at")), F.col("batch_no") <= F.col("at"))
    report = TR.final_report(upto.drop("batch_no").withColumnRenamed("at", "batch_no"), ["model", "batch_no"])
    path = scratch_path(spark, "report_at_batch")
    report.select("model", "batch_no", "n", "precision", "recall", "f1", "accuracy").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def write_report(spark: SparkSession, d: str) -> DataFrame:
    """Naive Bayes per-batch report rows, written per batch and read back."""
    report = TR.batch_report(_all_models_wide(spark, d)).where(F.col("model") == "nb")
    path = scratch_path(spark, "reports")
    write_partitions(report, path, "batch_no")
    write_partitions(report, path, "batch_no")  # rewriting a batch replaces it
    return spark.read.parquet(path).select("model", F.col("batch_no").cast("bigint"), "n", "precision", "recall", "f1", "accuracy")


# --- clustering -------------------------------------------------------------

def _train_seq(spark, d) -> DataFrame:
    return TR.number_batches(cut_lineage(line_features(spark, table(d, TRAIN))))


def kmeans_init(spark: SparkSession, d: str) -> DataFrame:
    """Two centres seeded by k-means++ from the first non-empty training batch."""
    feats = _train_seq(spark, d)
    return kmeans.seed_plus_plus(feats.where(F.col("seq") == 1))


def _saved_clusters(spark: SparkSession, d: str, spec: kmeans.KMeansSpec) -> ModelStore:
    """Train two-means over the training table, one saved version per non-empty batch."""
    store = ModelStore(spark, scratch_path(spark, "clusters"))
    TrainClusters(store, spec)(_train(spark, d), 0)
    return store


def kmeans_update(spark: SparkSession, d: str) -> DataFrame:
    """Centres and sizes after mini-batch two-means over every training batch, read back from the newest saved version."""
    never_settled = kmeans.KMeansSpec(tolerances=(-1.0, -1.0))
    return _saved_clusters(spark, d, never_settled).load_kmeans().select("cluster", "idx", "value")


def centroid_drift(spark: SparkSession, d: str) -> DataFrame:
    """Distance each centre moved between snapshots every 1520 non-empty batches."""
    feats = _train_seq(spark, d)
    seeds = kmeans.seed_plus_plus(feats.where(F.col("seq") == 1))
    fold = kmeans.fold(feats, TR.LINE_ORDER, seeds, kmeans.KMeansSpec(tolerances=(-1.0, -1.0)))
    return fold.drift.select("seq", "cluster", "drift")


def kmeans_converged(spark: SparkSession, d: str) -> DataFrame:
    """Whether clustering stopped on settled centres, and when, as recorded with the saved model."""
    store = _saved_clusters(spark, d, kmeans.KMeansSpec())
    stop = read_or_none(spark, store.path("kmeans_stop"))
    trained = store.versions("kmeans_versions").agg(F.max("version").alias("batches_trained"))
    stopped = F.lit(stop.first()["stop_seq"] if stop is not None else None).cast("bigint")
    return trained.select(stopped.isNotNull().alias("converged"), stopped.alias("stop_seq"), "batches_trained")


def label_centres(train_feats: DataFrame) -> DataFrame:
    """Centre 0: mean vector of records labelled 0; centre 1: of records labelled 4."""
    lo, hi = CLASSES
    counts = train_feats.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    sums = (train_feats.select("label", F.explode("features").alias("f"))
            .groupBy("label", F.col("f.idx").alias("idx")).agg(F.sum("f.value").alias("s")))
    cluster = F.when(F.col("label") == lo, 0).otherwise(1)
    return (sums.join(F.broadcast(counts), "label").where(F.col("label").isin(lo, hi))
            .select(cluster.alias("cluster"), "idx", (F.col("s") / F.col("n")).alias("value")))


def _assigned_test(spark, d) -> DataFrame:
    centres = cut_lineage(label_centres(line_features(spark, table(d, TRAIN))))
    test = cut_lineage(line_features(spark, table(d, TEST)))
    return kmeans.assign(test, centres, LINE_KEEP), test


def kmeans_assign(spark: SparkSession, d: str) -> DataFrame:
    """Every valid test record's nearest label-mean centre and its squared distance."""
    assigned, _ = _assigned_test(spark, d)
    return _keys(assigned.select(*RECORD_KEYS, "cluster", "dist"))


def svd_project(spark: SparkSession, d: str) -> DataFrame:
    """Each test batch projected on its own top two singular directions."""
    test = cut_lineage(line_features(spark, table(d, TEST)))
    pcs = svd.project_batches(test)
    return _keys(test.join(pcs, "_rid").select(*RECORD_KEYS, "pc1", "pc2"))


def cluster_points(spark: SparkSession, d: str) -> DataFrame:
    """Test records with 2-D coordinates, true label and assigned cluster."""
    assigned, test = _assigned_test(spark, d)
    pcs = svd.project_batches(test)
    return _keys(assigned.join(pcs, "_rid").select(*RECORD_KEYS, "pc1", "pc2", "label", "cluster"))


def cluster_contingency(spark: SparkSession, d: str) -> DataFrame:
    """Running label-by-cluster counts after each test batch."""
    assigned, _ = _assigned_test(spark, d)
    cells = [(lab, k) for lab in CLASSES for k in range(kmeans.K)]
    per_batch = assigned.groupBy("batch_no").agg(*[
        F.count_if((F.col("label") == lab) & (F.col("cluster") == k)).alias(f"c_{lab}_{k}") for lab, k in cells])
    w = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_batch.select("batch_no", *[F.sum(f"c_{lab}_{k}").over(w).alias(f"c_{lab}_{k}") for lab, k in cells])
    arr = F.array(*[F.struct(F.lit(lab).cast("bigint").alias("label"), F.lit(k).alias("cluster"),
                             F.col(f"c_{lab}_{k}").cast("bigint").alias("n")) for lab, k in cells])
    return running.select("batch_no", F.explode(arr).alias("c")).select("batch_no", "c.label", "c.cluster", "c.n")


def kmeans_train_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Full-batch two-means over every corpus message with text."""
    return kmeans.lloyd(archive_features(spark, table(d, CORPUS)))

