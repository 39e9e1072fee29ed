"""Index, batch-search and SQL-function jobs over a folder of tables."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions import text as textfn
from folio.operators import batch, postings, search, sql_functions, vector_codes, vector_index as ivf
from folio.operators.ordering import partitions_by_size
from folio.operators.similarity_join import similar_pairs
from folio.plans.common import DIM, TWO_WORD_QUERY, corpus, probe_vector
from folio.session import run_dir
from folio.sources.tables import read_table

log = logging.getLogger(__name__)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ivf_centroids")


def query_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged search string as its sorted set of query lexemes."""
    req = _requests(spark, data_dir)
    return req.select("request_id", textfn.query_terms(F.col("search_text")).alias("terms"))


def lexicon_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.build_lexicon(corpus(spark, data_dir))


def postings_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings, write them laid out by lexeme, and return the written table."""
    out = f"{run_dir(spark, 'postings')}/postings"
    postings.write_postings(postings.build_postings(corpus(spark, data_dir)), out)
    return spark.read.parquet(out)


def postings_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-word keyword search answered from freshly written postings and their rank bounds."""
    c = corpus(spark, data_dir)
    out = run_dir(spark, "ranked-postings")
    postings.write_ranked_postings(postings.build_postings(c), out)
    found, bounds = spark.read.parquet(f"{out}/postings"), spark.read.parquet(f"{out}/bounds")
    return postings.postings_search(found, c, TWO_WORD_QUERY, 10, 150, bounds)


def batch_search(spark: SparkSession, data_dir: str, side_dir: str | None = None) -> DataFrame:
    """Answer every logged request; unusable ones are written with their reason as a side output."""
    c = corpus(spark, data_dir)
    results, rejected = batch.batch_search(c, _requests(spark, data_dir), DIM)
    side = side_dir or f"{run_dir(spark, 'batch_search')}/rejected"
    rejected.write.mode("append").parquet(side)
    return results


def batch_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_search(spark, data_dir)


def _vector_sql(q: list[float]) -> str:
    return "array(" + ", ".join(f"CAST({float(x)!r} AS FLOAT)" for x in q) + ")"


def sql_search_functions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL table functions and call vector_search with only the query vector."""
    c = corpus(spark, data_dir)
    sql_functions.register(spark, c)
    return spark.sql(f"SELECT * FROM vector_search({_vector_sql(probe_vector(c))})")


def hybrid_search_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid search called from SQL with the keywords and the query vector as named arguments."""
    c = corpus(spark, data_dir)
    sql_functions.register(spark, c)
    return spark.sql(
        f"SELECT * FROM hybrid_search(search_text => :words, query_embedding => {_vector_sql(probe_vector(c))})",
        args={"words": TWO_WORD_QUERY},
    )


def ivf_assign(spark: SparkSession, corpus_df: DataFrame, centroids: DataFrame, out: str) -> DataFrame:
    """Assign every usable vector to its nearest list and write the corpus partitioned by list_id.

    A list is written by as many tasks as its share of the bytes asks for, so its files are neither tiny nor huge.
    """
    list_ids, cents = ivf.load_centroids(centroids)
    assigned = ivf.assign_lists(corpus_df, list_ids, cents)
    tasks = partitions_by_size(corpus_df)
    pieces = -(-tasks // max(len(list_ids), 1))
    placed = assigned.repartition(tasks, "list_id", F.pmod(F.xxhash64("id"), F.lit(pieces)))
    placed.write.mode("errorifexists").partitionBy("list_id").parquet(out)
    return spark.read.schema(assigned.schema).parquet(out)


def ivf_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{run_dir(spark, 'ivf')}/index"
    return ivf_assign(spark, corpus(spark, data_dir), _centroids(spark, data_dir), out).select("id", "list_id")


def ivf_search(
    index: DataFrame,
    centroids: DataFrame,
    q: list[float],
    probes: int = 1,
    similarity_threshold: float = 0.7,
    max_results: int = 10,
) -> DataFrame:
    """Vector search within the ``probes`` lists nearest ``q``; the list filter prunes partitions."""
    list_ids, cents = ivf.load_centroids(centroids)
    probed = ivf.probe_lists(q, list_ids, cents, probes)
    rows = index.where(F.col("list_id").isin(probed))
    return search.vector_search(rows, q, similarity_threshold, max_results)


def ivf_build(corpus_df: DataFrame, trained: DataFrame, out: str, book: vector_codes.Codebook | None = None) -> DataFrame:
    """Write the corpus as an index over trained centroids: a folder for each branch, rows in order of their list.

    There may be any number of lists, as a list needs no folder of its own. With
    a codebook, codes are stored in place of the vectors.
    """
    assigned = ivf.assign_by_tree(corpus_df, ivf.load_tree(trained))
    if book is not None:
        assigned = vector_codes.encode_vectors(assigned, book)
    tasks = partitions_by_size(corpus_df)
    laid = assigned.repartitionByRange(tasks, "branch_id", "list_id", "id").sortWithinPartitions("branch_id", "list_id", "id")
    laid.write.mode("errorifexists").partitionBy("branch_id").parquet(out)
    return corpus_df.sparkSession.read.schema(assigned.schema).parquet(out)


def _probed_rows(index: DataFrame, trained: DataFrame, q: list[float], probes: int) -> DataFrame:
    """Rows of the ``probes`` lists nearest ``q``: only their branches' folders and their own row groups are read."""
    tree = ivf.load_tree(trained)
    probed = ivf.probe_lists(q, np.arange(len(tree.centroids)), tree.centroids, probes)
    branches = {int(b) for b in np.searchsorted(tree.first, probed, side="right") - 1}
    return index.where(F.col("branch_id").isin(*branches) & F.col("list_id").isin(*probed))


def ivf_tree_search(
    index: DataFrame, trained: DataFrame, q: list[float], probes: int, similarity_threshold: float = 0.7, max_results: int = 10
) -> DataFrame:
    """Vector search in the ``probes`` lists nearest ``q`` of an index over trained centroids."""
    return search.vector_search(_probed_rows(index, trained, q, probes), q, similarity_threshold, max_results)


def ivf_coded_search(
    codes: DataFrame, trained: DataFrame, corpus_df: DataFrame, book: vector_codes.Codebook, q: list[float], probes: int,
    similarity_threshold: float = 0.7, max_results: int = 10,
) -> DataFrame:
    """``ivf_tree_search`` over an index of codes: the probed lists hold a few bytes for each vector."""
    return vector_codes.coded_search(_probed_rows(codes, trained, q, probes), corpus_df, book, q, similarity_threshold, max_results)


def coded_index_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train lists and codes on the corpus, index the codes by list and search a tenth of the lists."""
    c, out = corpus(spark, data_dir), run_dir(spark, "ivf-coded")
    probe = probe_vector(c)
    ivf_train(c).write.parquet(f"{out}/centroids")
    trained = spark.read.parquet(f"{out}/centroids")
    book = vector_codes.learn_codebook(c, DIM)
    codes = ivf_build(c.select("id", "embedding"), trained, f"{out}/codes", book)
    return ivf_coded_search(codes, trained, c, book, probe, max(1, trained.count() // 10))


def trained_index_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train lists on the corpus, build the index over them and search a tenth of the lists."""
    c, out = corpus(spark, data_dir), run_dir(spark, "ivf-trained")
    ivf_train(c).write.parquet(f"{out}/centroids")
    trained = spark.read.parquet(f"{out}/centroids")
    index = ivf_build(c, trained, f"{out}/index")
    return ivf_tree_search(index, trained, probe_vector(c), max(1, trained.count() // 10))


def ivf_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    cents = _centroids(spark, data_dir)
    index = ivf_assign(spark, c, cents, f"{run_dir(spark, 'ivf')}/index")
    return ivf_search(index, cents, probe_vector(c), 1, 0.7, 10)


def vector_requests(requests: DataFrame, dim: int = DIM) -> DataFrame:
    """Usable vector-mode requests, normalised as batch search does."""
    norm = batch.normalise_requests(requests, dim)
    return norm.where((F.col("mode") == "vector") & F.col("reason").isNull())


def probed_answers(
    corpus_df: DataFrame, requests: DataFrame, centroids: DataFrame, probes: int, dim: int = DIM
) -> DataFrame:
    """``(request_id, rank, id, similarity)`` of list-probing search for every usable vector request."""
    list_ids, cents = ivf.load_centroids(centroids)
    reqs = vector_requests(requests, dim)
    near = F.explode(ivf.nearest_lists(F.col("q"), list_ids, cents, probes)).alias("near")
    lists = reqs.select("request_id", "q", "threshold", "k", near).select("*", "near.*").drop("near")
    w = Window.partitionBy("request_id").orderBy(F.desc("centroid_sim"), F.asc("list_id"))
    probed = lists.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.lit(int(probes)))
    members = ivf.assign_lists(corpus_df.select("id", "embedding"), list_ids, cents).select("id", "embedding", "list_id")
    kept = batch.nearest_in_lists(members, probed.select("request_id", "q", "threshold", "k", "list_id"), dim)
    kmax = reqs.agg(F.coalesce(F.max("k"), F.lit(0))).head()[0] or 0
    wr = Window.partitionBy("request_id").orderBy(F.desc("similarity"), F.asc("id"))
    ranked = kept.withColumn("rank", F.row_number().over(wr))
    return ranked.where((F.col("rank") <= F.lit(int(kmax))) & (F.col("rank") <= F.col("k"))).select(
        "request_id", F.col("rank").cast("int"), "id", "similarity"
    )


def ivf_recall_report(corpus_df: DataFrame, requests: DataFrame, centroids: DataFrame, probes: int = 1) -> DataFrame:
    """Per usable vector request: exact answer size, how many of it list probing finds, and recall."""
    exact, _ = batch.batch_search(corpus_df, requests.where(F.col("mode") == "vector"), DIM)
    approx = probed_answers(corpus_df, requests, centroids, probes)
    reqs = vector_requests(requests).select("request_id")
    # Both answers by request and id, so that the exact search runs once.
    hits = exact.groupBy("request_id", "id").agg(F.count(F.lit(1)).alias("n"))
    found = approx.groupBy("request_id", "id").agg(F.count(F.lit(1)).alias("found"))
    counts = hits.join(found, ["request_id", "id"], "left").groupBy("request_id").agg(
        F.sum("n").alias("exact_n"), F.sum(F.col("n") * F.col("found")).alias("found_n")
    )
    out = reqs.join(counts, "request_id", "left")
    e = F.coalesce("exact_n", F.lit(0)).cast("int")
    f = F.coalesce("found_n", F.lit(0)).cast("int")
    return out.select(
        "request_id",
        e.alias("exact_n"),
        f.alias("found_n"),
        F.when(e == 0, F.lit(1.0)).otherwise(f.cast("double") / e.cast("double")).alias("recall"),
    )


def ivf_recall_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ivf_recall_report(corpus(spark, data_dir), _requests(spark, data_dir), _centroids(spark, data_dir), 1)


def approx_vector_topk(corpus_df: DataFrame, requests: DataFrame, dim: int = DIM) -> DataFrame:
    """Top-k similar chunks for every usable vector request, from one pass over the vectors.

    Only vectors are read, no texts.  Each task passes on its k best chunks of a
    request; their exact similarities decide the order.
    """
    asked = vector_requests(requests, dim)
    near = batch.nearest_chunks(corpus_df, asked.dropDuplicates(["qkey"]), dim)
    scored = (
        asked.select("request_id", "qkey", "q", "k", "threshold")
        .join(near, "qkey")
        .join(corpus_df.select("id", "embedding"), "id")
        .select("request_id", "k", "threshold", "id", ivf.cosine_pair(F.col("q"), F.col("embedding"), dim).alias("similarity"))
        .where(F.col("similarity") >= F.col("threshold"))
    )
    best = Window.partitionBy("request_id").orderBy(F.desc("similarity"), F.asc("id"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.col("k"))
    return ranked.select("request_id", F.col("rank").cast("int"), "id", "similarity")


def approx_vector_topk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_vector_topk(corpus(spark, data_dir), _requests(spark, data_dir))


THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)


def similarity_threshold_report(corpus_df: DataFrame, requests: DataFrame, thresholds=THRESHOLDS, dim: int = DIM) -> DataFrame:
    """How many chunks logged vector requests would find at several thresholds, to choose a default.

    Columns: threshold, n_requests, n_unanswered, mean_results and median_results.
    The requests' own thresholds and limits play no part.
    """
    counts = batch.similarity_counts(corpus_df, vector_requests(requests, dim), thresholds, dim)
    figures = counts.groupBy("threshold").agg(
        F.count("*").alias("n_requests"), F.count_if(F.col("results") == 0).alias("n_unanswered"),
        F.avg("results").alias("mean_results"), F.median("results").alias("median_results"),
    )
    every = corpus_df.sparkSession.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    return every.join(figures, "threshold", "left").fillna(0, ["n_requests", "n_unanswered"])


def similarity_threshold_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity_threshold_report(corpus(spark, data_dir), _requests(spark, data_dir))


def ivf_centroid_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of assignment and averaging from the stored initial centroids."""
    list_ids, cents = ivf.load_centroids(_centroids(spark, data_dir))
    _, _, table = ivf.refine_centroids(corpus(spark, data_dir), list_ids, cents, 10)
    return table


def ivf_train(corpus_df: DataFrame, lists: int | None = None, rounds: int = 10, dim: int = DIM) -> DataFrame:
    """Fresh centroids learned from the corpus; the list count follows the table size unless given.

    Columns: list_id, centroid, branch_id (centroids of a branch are near each other
    and have consecutive list_ids) and n_members. An empty corpus gives no rows.
    """
    spark, schema = corpus_df.sparkSession, "list_id int, centroid array<float>, branch_id int, n_members bigint"
    n = corpus_df.where(ivf.usable(F.col("embedding"), dim)).count()
    if not n:
        return spark.createDataFrame([], schema)
    tree, members = ivf.train_tree(corpus_df, lists or ivf.advised_lists(n), dim, rounds)
    branch = np.repeat(np.arange(len(tree.branches)), np.diff(tree.first))
    columns = {"list_id": np.arange(len(members)), "centroid": list(tree.centroids), "branch_id": branch, "n_members": members}
    return spark.createDataFrame(pa.table(columns), schema)


def ivf_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ivf_train(corpus(spark, data_dir))


def vector_similarity_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of chunks whose vectors are nearly identical."""
    return similar_pairs(corpus(spark, data_dir), 0.98, DIM)
