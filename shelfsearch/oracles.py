"""SQL statements (DuckDB dialect) that state what some jobs return, keyed by job name.

Each statement reads the tables registered as views under their own names.
The statements live beside their jobs; this module only gathers them.
"""

from shelfsearch.plans import collection_jobs as C
from shelfsearch.plans import quality_jobs as Q
from shelfsearch.plans import search_jobs as S
from shelfsearch.plans import topic_jobs as T
from shelfsearch.plans import topic_sql as R

ORACLES = {
    "read_topic_batch": T.ARCHIVE_ROWS_SQL,
    "decode_messages": T.DECODED_MESSAGES_SQL,
    "dedupe_messages": T.DISTINCT_MESSAGES_SQL,
    "offset_gaps": T.OFFSET_GAPS_SQL,
    "checkpoint_lag": T.CHECKPOINT_LAG_SQL,
    "monitor_dead_letters": Q.DEAD_LETTER_COUNTS_SQL,
    "dead_letter_alerts": Q.DEAD_LETTER_ALERTS_SQL,
    "derive_product_events": Q.DERIVED_EVENTS_SQL,
    "read_collection": S.SEARCHABLE_DOCUMENTS_SQL,
    "embed_queries": S.REQUEST_VECTORS_SQL,
    "semantic_search": S.REQUEST_HITS_SQL,
    "vector_topk": S.CENTROID_HITS_SQL,
    "assign_vector_lists": S.LIST_ASSIGNMENT_SQL,
    "distinct_search_texts": S.DISTINCT_TEXTS_SQL,
    "collection_duplicates": C.REPEATED_SOURCES_SQL,
    "compact_collection": C.COMPACTED_COLLECTION_SQL,
    "collection_vector_audit": C.VECTOR_PROBLEMS_SQL,
    "product_keywords": C.PRODUCT_KEYWORDS_SQL,
    "validate_records": R.VALIDATION_SQL,
    "route_dead_letters": R.DEAD_LETTERS_SQL,
    "publish_dead_letters": R.DEAD_LETTER_MESSAGES_SQL,
    "validation_summary": R.VALIDATION_SUMMARY_SQL,
    "parse_records": R.PARSED_SQL,
    "parse_records_corrupt": R.PARSED_CORRUPT_SQL,
    "flatten_records_keyed": R.KEYED_RECORDS_SQL,
    "cast_price_double": R.PRICE_DOUBLE_SQL,
    "error_policy_skip": R.VALID_RECORDS_SQL,
    "render_content": R.CONTENT_SQL,
    "serialize_records": R.SERIALIZED_SQL,
    "embed_content": R.EMBEDDED_CONTENT_SQL,
    "ingest_batch": R.DOCUMENTS_SQL,
    "product_price_history": T.PRICE_PERIODS_SQL,
    "latest_product_state": R.LATEST_STATE_SQL,
    "preview_rows": R.PREVIEW_SQL,
    "replay_dead_letters": R.REPLAYED_SQL,
    "unwrap_payloads": R.PAYLOADS_SQL,
    "ingest_mixed_topic": R.MIXED_DOCUMENTS_SQL,
    "filtered_search": S.FILTERED_HITS_SQL,
    "product_search": S.PRODUCT_HITS_SQL,
    "vector_search_ann": S.PROBED_HITS_SQL,
    "vector_search_ann_trained": S.REQUEST_HITS_SQL,
    "all_pairs_topk_embeddings": S.EMBEDDING_NEIGHBOURS_SQL,
    "embed_documents": S.DOCUMENT_VECTORS_SQL,
    "search_documents": S.DOCUMENT_HITS_SQL,
    "reembed_collection": C.REEMBEDDED_SQL,
    "publish_topic": C.PUBLISHED_SQL,
    "enrich_content": C.ENRICHED_SQL,
    "upsert_collection": C.UPSERTED_SQL,
    "generate_product_events": Q.GENERATED_SQL,
    "ingest_framed_topic": R.FRAMED_DOCUMENTS_SQL,
    "ingest_enriched": C.ENRICHED_DOCUMENTS_SQL,
    "near_duplicate_documents": S.NEAR_DUPLICATES_SQL,
    "ann_recall": S.ANN_RECALL_SQL,
}
