"""Search jobs: embed requests, rank stored documents, build and probe the index.

Each job takes ``(spark, tables_dir)`` like the topic jobs. The collection is
read with only the columns a job needs, so the vectors of unused fields are
never read from Parquet.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsearch.functions.text import normalise_text
from shelfsearch.operators import index as ix
from shelfsearch.operators.embedding import HashingEmbedder, UnicodeHashingEmbedder, embed_queries
from shelfsearch.operators.search import project_hits, semantic_search, top_k_by_dot
from shelfsearch.operators.similarity import modal_width, near_duplicate_pairs
from shelfsearch.plans.ingest import ingest_messages, log_place
from shelfsearch.sinks.files import exists
from shelfsearch.sources.collection import open_for_search, read_collection, searchable_rows
from shelfsearch.sources.tables import collection_dir, materialize, read_table, run_dir, spread
from shelfsearch.spec import DEFAULT_DIM, DEFAULT_MODEL_ID

HITS = ["query_id", "rank", "doc_id", "score"]
DISPLAY_FIELDS = ["product_id", "brandName", "articleType", "price", "store_id", "season", "ageGroup"]
ANN_BUDGET = 100


def collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_collection")


def searchable_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return searchable_rows(collection(spark, tables_dir))


def request_vectors(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    requests = read_table(spark, tables_dir, "search_requests")
    return embed_queries(requests, embedder or HashingEmbedder(),
                         collection_model=DEFAULT_MODEL_ID, collection_dim=DEFAULT_DIM)


# ---------------------------------------------------------------- collection reads

def read_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents whose vectors can be scored (64 whole elements, query model)."""
    cols = ["doc_id", "store_id", "product_id", "count", "price", "size", "ageGroup", "gender", "season",
            "fashionType", "brandName", "baseColor", "articleType", "content", "vector", "model_id"]
    return searchable_collection(spark, tables_dir).select(*cols)


def embed_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search request's text embedded as typed with the collection's model."""
    return request_vectors(spark, tables_dir).select("query_id", "model_id", "vector")


def distinct_search_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests grouped by normalised text, so each distinct text is embedded once."""
    requests = read_table(spark, tables_dir, "search_requests")
    normed = requests.withColumn("norm_text", normalise_text(F.col("text"))).where(
        F.col("norm_text").isNotNull() & (F.length("norm_text") > 0))
    return normed.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("query_id").alias("first_query_id"),
        F.min("submitted_at").alias("first_submitted_at"))


# ---------------------------------------------------------------- exact search

def semantic_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five searchable documents per request by dot product."""
    corpus = spread(searchable_collection(spark, tables_dir).select("doc_id", "vector"))
    return semantic_search(corpus, request_vectors(spark, tables_dir)).select(*HITS)


def product_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: embed each request, take the top five products, show seven fields.

    The display fields travel with the candidates out of the single scan of the
    collection, so no join back to the collection is needed.
    """
    corpus = spread(open_for_search(collection(spark, tables_dir)).select("doc_id", "vector", *DISPLAY_FIELDS))
    hits = semantic_search(corpus, request_vectors(spark, tables_dir), payload=DISPLAY_FIELDS)
    return project_hits(hits, DISPLAY_FIELDS)


def filtered_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search restricted to formal winter wear for a male child priced under 20."""
    wanted = ((F.col("fashionType") == "formal") & (F.col("season") == "winter") & (F.col("gender") == "male")
              & (F.col("ageGroup") == "child") & (F.col("price") < 20))
    corpus = spread(searchable_collection(spark, tables_dir).where(wanted).select("doc_id", "vector"))
    return semantic_search(corpus, request_vectors(spark, tables_dir)).select(*HITS)


def vector_topk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top five documents for each index centroid used as a query vector."""
    corpus = spread(searchable_collection(spark, tables_dir).select("doc_id", "vector"))
    cents = read_table(spark, tables_dir, "index_centroids").select("list_id", F.col("centroid").alias("vector"))
    hits = top_k_by_dot(corpus, cents, k=5, query_id="list_id")
    return hits.select(F.col("query_id").cast("int").alias("list_id"), "rank", "doc_id", "score")


def search_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests answered from the multilingual documents with the Unicode hashing embedder."""
    emb = UnicodeHashingEmbedder()
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    from shelfsearch.operators.embedding import embed_text
    corpus = embed_text(docs, emb, input="text").where(F.col("vector").isNotNull()).select("doc_id", "vector")
    corpus = materialize(corpus, "document-vectors")
    requests = read_table(spark, tables_dir, "search_requests")
    queries = embed_queries(requests, emb)
    return semantic_search(corpus, queries).select(*HITS)


def embed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The multilingual documents embedded with the Unicode hashing embedder."""
    from shelfsearch.operators.embedding import embed_text
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return embed_text(docs, UnicodeHashingEmbedder(), input="text").select("doc_id", "vector")


def all_pairs_topk_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every shared embedding, its five most similar other embeddings."""
    emb = read_table(spark, tables_dir, "embeddings")
    width = modal_width(emb, "embedding")
    rows = spread(emb.where(F.col("embedding").isNotNull() & (F.size("embedding") == F.lit(width))).select(
        "vec_id", F.col("embedding").alias("vector")))
    hits = top_k_by_dot(rows.withColumnRenamed("vec_id", "doc_id"), rows, k=5, dim=width or 0,
                        query_id="vec_id", exclude_same_id=True)
    return hits.select(F.col("query_id").alias("vec_id"), "rank", F.col("doc_id").alias("neighbor_id"), "score")


# ---------------------------------------------------------------- index

def _centroids(spark: SparkSession, tables_dir: str):
    pdf = (read_table(spark, tables_dir, "index_centroids").where(F.col("model_id") == DEFAULT_MODEL_ID)
           .select("list_id", "centroid").orderBy("list_id").toPandas())
    C = np.stack([np.asarray(c, dtype=np.float64) for c in pdf["centroid"].values])
    return C, pdf["list_id"].to_numpy(dtype=np.int64)


def write_lists(assigned: DataFrame, path: str) -> DataFrame:
    """Documents written by ``list_id``; each list gets as many files as its size needs, a small one a single file."""
    assigned.hint("rebalance", "list_id").write.partitionBy("list_id").parquet(path)
    return assigned.sparkSession.read.parquet(path)


def assign_vector_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every searchable document's nearest index list by dot product with the fixed centroids."""
    C, ids = _centroids(spark, tables_dir)
    assigned = ix.assign_lists(searchable_collection(spark, tables_dir), C, ids)
    return write_lists(assigned, collection_dir(spark, "assign-lists")).select("doc_id", "list_id", "score")


def _list_sizes(indexed: DataFrame, ids: np.ndarray) -> np.ndarray:
    size_of = {r["list_id"]: r["count"] for r in indexed.groupBy("list_id").count().collect()}
    return np.array([size_of.get(int(i), 0) for i in ids], dtype=np.int64)


def vector_search_ann_job(spark: SparkSession, tables_dir: str, index: str | None = None) -> DataFrame:
    """Approximate top five: score only documents of the nearest lists, up to a budget of 100.

    ``index`` holds the documents by list; it is built on the first call and only read by later ones.
    """
    C, ids = _centroids(spark, tables_dir)
    index = index or collection_dir(spark, "ann-index")
    if exists(spark, index):
        indexed = spark.read.parquet(index)
    else:
        indexed = write_lists(ix.assign_lists(searchable_collection(spark, tables_dir), C, ids), index)
    queries = request_vectors(spark, tables_dir).where(F.col("vector").isNotNull())
    return ix.search_lists(indexed, ix.probe_lists(queries, C, ids, _list_sizes(indexed, ids), ANN_BUDGET))


def build_vector_index_job(spark: SparkSession, tables_dir: str, n_lists: int = 32, index: str | None = None) -> DataFrame:
    """Cluster the searchable vectors (unit-scaled) into 32 lists; write centroids and collection under ``index``.

    An index that is there already is returned as it is.
    """
    index = index or os.path.join(run_dir(spark, "build-index"), "index")
    centroids = os.path.join(index, "centroids")
    if not exists(spark, centroids):
        coll = searchable_collection(spark, tables_dir)
        C, counts = ix.train_centroids(coll.select("vector"), n_lists)
        write_lists(ix.assign_lists(coll, C, np.arange(n_lists), metric="distance", unit=True), os.path.join(index, "collection"))
        rows = [(i, [float(x) for x in c], int(n)) for i, (c, n) in enumerate(zip(C, counts))]
        spark.createDataFrame(rows, "list_id int, centroid array<float>, size long").coalesce(1).write.parquet(centroids)
    return spark.read.parquet(centroids)


def vector_search_ann_trained_job(spark: SparkSession, tables_dir: str, n_lists: int = 32, index: str | None = None) -> DataFrame:
    """Top five per request from a trained index, reading only lists that can matter.

    A first pass reads the nearest lists up to the candidate budget. Each list's
    radius bounds the score of all its members, so a second pass reads only
    the unread lists whose bound reaches the query's fifth score so far. Every
    document that could enter the top five is scored, so ties resolve as in
    exact search; the saving is the lists left unread. An existing ``index`` is used as it is.
    """
    index = index or os.path.join(run_dir(spark, "ann-trained"), "index")
    trained = build_vector_index_job(spark, tables_dir, n_lists, index).orderBy("list_id").toPandas()
    C, ids = np.stack(trained["centroid"].map(np.asarray)), trained["list_id"].to_numpy(np.int64)
    indexed = spark.read.parquet(os.path.join(index, "collection"))
    radius = ix.list_radii(indexed, C, ids)
    queries = request_vectors(spark, tables_dir).where(F.col("vector").isNotNull())
    probed = materialize(ix.probe_lists(queries, C, ids, trained["size"].to_numpy(np.int64), ANN_BUDGET).select("query_id", "vector", "probe"), "probes")
    first = materialize(ix.search_lists(indexed, probed), "first-hits")
    floors = first.where(F.col("rank") == 5).select("query_id", F.col("score").alias("kth_score"))
    widened = ix.lists_reaching(probed.join(floors, "query_id", "left"), C, ids, radius)
    second = ix.search_lists(indexed, widened.select("query_id", "vector", F.col("probe_more").alias("probe")))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return (first.unionByName(second).withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= 5)
            .select("query_id", "rank", "doc_id", "score"))


def ann_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request with hits: how many of its exact top five the index search also returns.

    ``recall`` is found / min(5, searchable documents), the measure to tune the
    candidate budget and the number of lists on real requests. Both searches
    leave k rows per query, so the comparison joins small tables only.
    """
    exact = semantic_search_job(spark, tables_dir).select("query_id", "doc_id")
    approx = vector_search_ann_job(spark, tables_dir).select("query_id", "doc_id")
    per_query = exact.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_exact"))
    found = exact.join(approx, ["query_id", "doc_id"], "left_semi").groupBy("query_id") \
        .agg(F.count(F.lit(1)).alias("n_found"))
    return (per_query.join(found, "query_id", "left")
            .select("query_id", "n_exact", F.coalesce(F.col("n_found"), F.lit(0)).alias("n_found"))
            .withColumn("recall", F.col("n_found") / F.least(F.lit(5), F.col("n_exact"))))


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored documents whose unit vectors have cosine similarity of at least 0.99."""
    corpus = spread(searchable_collection(spark, tables_dir).select("doc_id", "vector"))
    return near_duplicate_pairs(corpus, 0.99)


# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL over the tables registered as views under their names.

SEARCHABLE_SQL = """
select * from product_collection
where vector is not null and len(vector) = 64 and model_id = 'hash-embed-64'
  and len(list_filter(vector, lambda x: x is null or isnan(x))) = 0
"""

# The hashing embedder in SQL: tokens [a-z0-9]+ of the lower-cased text, one count per
# token in bucket md5-prefix % 64, scaled to unit length.
REQUEST_VECTORS_SQL = """
with t as (select query_id, text, regexp_extract_all(lower(text), '[a-z0-9]+') as toks from search_requests),
b as (select query_id, text,
             list_transform(toks, lambda w: (('0x' || substr(md5(w), 1, 8))::bigint % 64)::int) as bs from t),
c as (select query_id, text,
             list_transform(range(64), lambda i: len(list_filter(bs, lambda x: x = i))::double) as cnt from b),
n as (select query_id, text, cnt, sqrt(list_sum(list_transform(cnt, lambda x: x * x))) as nrm from c)
select query_id, 'hash-embed-64' as model_id,
       case when text is null then null
            when nrm > 0 then list_transform(cnt, lambda x: (x / nrm)::float)
            else list_transform(cnt, lambda x: x::float) end as vector
from n
"""

REQUEST_HITS_SQL = f"""
with q as ({REQUEST_VECTORS_SQL}), d as ({SEARCHABLE_SQL}),
s as (select q.query_id, d.doc_id, list_dot_product(q.vector::double[], d.vector::double[]) as score
      from q, d where q.vector is not null),
r as (select *, row_number() over (partition by query_id order by score desc, doc_id) as rank from s)
select query_id, rank::int as rank, doc_id, score from r where rank <= 5
"""

CENTROID_HITS_SQL = f"""
with d as ({SEARCHABLE_SQL}),
s as (select c.list_id, d.doc_id, list_dot_product(c.centroid::double[], d.vector::double[]) as score
      from index_centroids c, d),
r as (select *, row_number() over (partition by list_id order by score desc, doc_id) as rank from s)
select list_id, rank::int as rank, doc_id, score from r where rank <= 5
"""

LIST_ASSIGNMENT_SQL = f"""
with d as ({SEARCHABLE_SQL}),
s as (select d.doc_id, c.list_id, list_dot_product(c.centroid::double[], d.vector::double[]) as score
      from index_centroids c, d where c.model_id = 'hash-embed-64'),
r as (select *, row_number() over (partition by doc_id order by score desc, list_id) as rn from s)
select doc_id, list_id, score from r where rn = 1
"""

SEARCHABLE_DOCUMENTS_SQL = f"""
select doc_id, store_id, product_id, count, price, size, ageGroup, gender, season, fashionType, brandName,
       baseColor, articleType, content, vector, model_id from ({SEARCHABLE_SQL})
"""

# Unicode white space, as trimmed and collapsed by text normalisation.
_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DISTINCT_TEXTS_SQL = f"""
with n as (
  select query_id, submitted_at,
         lower(regexp_replace(regexp_replace(text, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '{_SPACE}+', ' ', 'g')) as norm_text
  from search_requests)
select norm_text, count(*) as n_requests, min(query_id) as first_query_id, min(submitted_at) as first_submitted_at
from n where norm_text is not null and length(norm_text) > 0 group by norm_text
"""

FILTERED_HITS_SQL = f"""
with q as ({REQUEST_VECTORS_SQL}),
d as (select * from ({SEARCHABLE_SQL}) where fashionType = 'formal' and season = 'winter' and gender = 'male'
      and ageGroup = 'child' and price < 20),
s as (select q.query_id, d.doc_id, list_dot_product(q.vector::double[], d.vector::double[]) as score
      from q, d where q.vector is not null),
r as (select *, row_number() over (partition by query_id order by score desc, doc_id) as rank from s)
select query_id, rank::int as rank, doc_id, score from r where rank <= 5
"""

PRODUCT_HITS_SQL = f"""
select h.query_id, h.rank, d.product_id, d.brandName, d.articleType, d.price, d.store_id, d.season, d.ageGroup
from ({REQUEST_HITS_SQL}) h join product_collection d on h.doc_id = d.doc_id
"""

# Probing rule of the fixed-centroid index: lists by centroid score (ties to the smaller
# list id), the shortest prefix holding at least 100 searchable documents, else all lists.
PROBED_HITS_SQL = f"""
with q as (select * from ({REQUEST_VECTORS_SQL}) where vector is not null),
c as (select list_id, centroid from index_centroids where model_id = 'hash-embed-64'),
d as ({SEARCHABLE_SQL}),
a as ({LIST_ASSIGNMENT_SQL}),
sz as (select list_id, count(*) as n from a group by list_id),
qc as (select q.query_id, c.list_id, coalesce(sz.n, 0) as n,
              row_number() over (partition by q.query_id
                                 order by list_dot_product(q.vector::double[], c.centroid::double[]) desc, c.list_id) as o
       from q, c left join sz on c.list_id = sz.list_id),
cum as (select *, sum(n) over (partition by query_id order by o rows between unbounded preceding and 1 preceding) as before
        from qc),
p as (select query_id, list_id from cum where coalesce(before, 0) < 100),
s as (select q.query_id, a.doc_id, list_dot_product(q.vector::double[], d.vector::double[]) as score
      from q join p on q.query_id = p.query_id join a on a.list_id = p.list_id join d on d.doc_id = a.doc_id),
r as (select *, row_number() over (partition by query_id order by score desc, doc_id) as rank from s)
select query_id, rank::int as rank, doc_id, score from r where rank <= 5
"""

EMBEDDING_NEIGHBOURS_SQL = """
with w as (select len(embedding) as w, count(*) as n from embeddings where embedding is not null group by 1
           order by n desc, w limit 1),
e as (select row_number() over () as rid, vec_id, embedding from embeddings
      where embedding is not null and len(embedding) = (select w from w)),
s as (select a.rid, a.vec_id, b.vec_id as neighbor_id,
             list_dot_product(a.embedding::double[], b.embedding::double[]) as score
      from e a, e b where a.vec_id <> b.vec_id),
r as (select *, row_number() over (partition by rid order by score desc, neighbor_id) as rank from s)
select vec_id, rank::int as rank, neighbor_id, score from r where rank <= 5
"""


def _unicode_vector(text: str) -> str:
    buckets = (f"list_transform(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{Nd}}]+'), "
               f"lambda w: (('0x' || substr(md5(w), 1, 8))::bigint % 64)::int)")
    counts = f"list_transform(range(64), lambda i: len(list_filter({buckets}, lambda x: x = i))::double)"
    return (f"case when {text} is null then null else "
            f"(select case when n > 0 then list_transform(c, lambda x: (x / n)::float) "
            f"else list_transform(c, lambda x: x::float) end "
            f"from (select c, sqrt(list_sum(list_transform(c, lambda x: x * x))) as n "
            f"from (select {counts} as c))) end")


DOCUMENT_VECTORS_SQL = f"select doc_id, {_unicode_vector('text')} as vector from documents"

DOCUMENT_HITS_SQL = f"""
with d as (select row_number() over () as rid, * from ({DOCUMENT_VECTORS_SQL}) where vector is not null),
q as (select query_id, {_unicode_vector('text')} as vector from search_requests where text is not null),
s as (select q.query_id, d.doc_id, list_dot_product(q.vector::double[], d.vector::double[]) as score from q, d),
r as (select *, row_number() over (partition by query_id order by score desc, doc_id) as rank from s)
select query_id, rank::int as rank, doc_id, score from r where rank <= 5
"""

# Every pair of searchable documents at cosine 0.99 or more (exact; the job may use
# any method that finds at least 95% of these).
NEAR_DUPLICATES_SQL = f"""
with u as (select doc_id, vector::double[] as v,
                  sqrt(list_sum(list_transform(vector, lambda x: x::double * x::double))) as n
           from ({SEARCHABLE_SQL})),
w as (select doc_id, list_transform(v, lambda x: x / n) as v from u where n > 0)
select a.doc_id as doc_a, b.doc_id as doc_b, list_dot_product(a.v, b.v) as cosine
from w a, w b where a.doc_id < b.doc_id and list_dot_product(a.v, b.v) >= 0.99
"""

ANN_RECALL_SQL = f"""
with e as ({REQUEST_HITS_SQL}), a as ({PROBED_HITS_SQL}),
f as (select e.query_id, count(a.doc_id) as n_found, count(*) as n_exact
      from e left join a on e.query_id = a.query_id and e.doc_id = a.doc_id group by e.query_id)
select query_id, n_exact, n_found, n_found / least(5, n_exact) as recall from f
"""


def ingest_and_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the product topic into a new collection and answer every search request from it."""
    target = collection_dir(spark, "ingest-and-search")
    ingest_messages(read_table(spark, tables_dir, "product_messages"), target)
    fields = ["source_partition", "source_offset", "product_id", "brandName", "articleType", "price", "store_id", "season", "ageGroup"]
    # Equal scores are ordered by the place in the log.
    corpus = open_for_search(read_collection(spark, target, only_searchable=False)).withColumn("doc_id", log_place())
    hits = semantic_search(corpus, request_vectors(spark, tables_dir), payload=fields, decimals=6)
    return hits.select("query_id", "rank", F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                       "score", *fields[2:])
