"""DuckDB SQL statements of what the topic jobs return, built from the record spec.

They state the same rules with DuckDB's JSON reader instead of Spark's, so a
test that runs both checks the rules, not one engine against itself. Each
statement reads the tables registered as views under their names.

* Strict validation uses ``json_valid`` / ``json_type``: integer fields need an
  integer literal within 32 bits, price a number, other fields a string.
* The permissive reader accepts single-quoted objects (read here by swapping
  the quote characters, which holds for values without embedded quotes),
  nulls a single field of the wrong type, and gives a number's text for a
  string field.
"""

from __future__ import annotations

from shelfsearch.spec import PRODUCT_SPEC, RecordSpec


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _absent(t: str) -> str:
    return f"({t} is null or {t} = 'NULL')"


def _int_literal(txt: str, name: str) -> str:
    t = f"json_type({txt}, '$.{name}')"
    return (f"({t} in ('BIGINT', 'UBIGINT') and "
            f"json_extract_string({txt}, '$.{name}')::hugeint between -2147483648 and 2147483647)")


def reasons_expr(txt: str = "txt", spec: RecordSpec = PRODUCT_SPEC, fix=None,
                 empty: str = "value is null or octet_length(value) = 0") -> str:
    """Reasons of a value whose strict-JSON text is ``txt`` (null when not valid JSON).

    ``fix(name, expr)`` rewrites a string field's value before its enum check.
    """
    fix = fix or (lambda name, expr: expr)
    type_ok, reasons = [], []
    for f in spec.fields:
        t = f"json_type({txt}, '$.{f.name}')"
        s = f"json_extract_string({txt}, '$.{f.name}')"
        if f.kind == "int":
            type_ok.append(f"({_absent(t)} or {_int_literal(txt, f.name)})")
            bad = f"{s}::bigint not between {int(f.low)} and {int(f.high)}"
            tag = "range"
        elif f.kind == "price":
            type_ok.append(f"({_absent(t)} or {t} in ('BIGINT', 'UBIGINT', 'DOUBLE'))")
            dec = f"try_cast({s} as decimal(38, 28))"
            bad = f"({dec} is null or {dec} not between {f.low} and {f.high})"
            tag = "range"
        else:
            type_ok.append(f"({_absent(t)} or {t} = 'VARCHAR')")
            bad = f"{fix(f.name, s)} not in ({', '.join(_lit(v) for v in f.values)})"
            tag = "enum"
        reasons.append(f"case when {_absent(t)} then 'required:{f.name}' when {bad} then '{tag}:{f.name}' end")
    return (f"case when {empty} then ['empty'] "
            f"when {txt} is null or json_type({txt}) <> 'OBJECT' then ['malformed'] "
            f"when not ({' and '.join(type_ok)}) then ['malformed'] "
            f"else list_filter([{', '.join(reasons)}], lambda x: x is not null) end")


def _messages(topic: str = "product_events") -> str:
    return f"""
select *, case when value is not null and json_valid(decode(value)) then decode(value) end as txt
from product_messages where topic = '{topic}'"""


def validated_sql(spec: RecordSpec = PRODUCT_SPEC) -> str:
    return f"""
select topic, "partition", "offset", key, value, "timestamp", {reasons_expr('txt', spec)} as reasons
from ({_messages()})"""


def _permissive_text(raw: str) -> str:
    """Text the permissive reader can read as an object, or null."""
    swapped = f"replace({raw}, '''', '\"')"
    return (f"case when json_valid({raw}) and json_type({raw}) = 'OBJECT' then {raw} "
            f"when not json_valid({raw}) and json_valid({swapped}) and json_type({swapped}) = 'OBJECT' "
            f"then {swapped} end")


def field_exprs(ptxt: str = "ptxt", spec: RecordSpec = PRODUCT_SPEC, price_type: str = "float",
                fix=None) -> list[str]:
    """The record fields as the permissive reader gives them, from object text ``ptxt``."""
    fix = fix or (lambda name, expr: expr)
    out = []
    for f in spec.fields:
        t = f"json_type({ptxt}, '$.{f.name}')"
        s = f"json_extract_string({ptxt}, '$.{f.name}')"
        if f.kind == "int":
            out.append(f"case when {_int_literal(ptxt, f.name)} then {s}::int end as {f.name}")
        elif f.kind == "price":
            out.append(f"case when {t} in ('BIGINT', 'UBIGINT', 'DOUBLE') then {s}::double::{price_type} end"
                       f" as {f.name}")
        else:
            out.append(f"case when {t} in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') then {fix(f.name, s)} end"
                       f" as \"{f.name}\"")
    return out


def corrupt_expr(ptxt: str = "ptxt", raw: str = "raw", spec: RecordSpec = PRODUCT_SPEC) -> str:
    wrong = []
    for f in spec.fields:
        t = f"json_type({ptxt}, '$.{f.name}')"
        if f.kind == "int":
            wrong.append(f"(not {_absent(t)} and not {_int_literal(ptxt, f.name)})")
        elif f.kind == "price":
            wrong.append(f"(not {_absent(t)} and {t} not in ('BIGINT', 'UBIGINT', 'DOUBLE'))")
    return (f"case when {raw} is null or length({raw}) = 0 then false "
            f"when {ptxt} is null then true else ({' or '.join(wrong)}) end")


def parsed_sql(price_type: str = "float", spec: RecordSpec = PRODUCT_SPEC, topic: str = "product_events",
               text: str = "decode(value)") -> str:
    return f"""
with m as (select *, {text} as raw from product_messages where topic = '{topic}'),
p as (select *, {_permissive_text('raw')} as ptxt from m)
select topic, "partition", "offset", key, "timestamp", raw, ptxt, {', '.join(field_exprs('ptxt', spec, price_type))}
from p"""


FIELDS = ", ".join(f'"{n}"' for n in PRODUCT_SPEC.names)

VALIDATION_SQL = f"""
select topic, "partition", "offset", len(reasons) = 0 as valid, reasons from ({validated_sql()})
"""

DEAD_LETTERS_SQL = f"""
select topic, "partition", "offset", key, value, "timestamp", reasons from ({validated_sql()}) where len(reasons) > 0
"""

DEAD_LETTER_MESSAGES_SQL = f"""
select key, value, 'product_events-dlq' as topic,
       [{{'key': 'source.topic', 'value': encode(topic)}},
        {{'key': 'source.partition', 'value': encode("partition"::varchar)}},
        {{'key': 'source.offset', 'value': encode("offset"::varchar)}}]
       || list_transform(reasons, lambda r: {{'key': 'reason', 'value': encode(r)}}) as headers
from ({DEAD_LETTERS_SQL})
"""

VALIDATION_SUMMARY_SQL = f"""
select topic, "partition", count(*) as n_rows, count(distinct "offset") as n_messages,
       count(*) - count(distinct "offset") as n_redelivered,
       count(distinct "offset") filter (where len(reasons) = 0) as n_valid,
       count(distinct "offset") filter (where len(reasons) > 0) as n_invalid,
       min("offset") as min_offset, max("offset") as max_offset
from ({validated_sql()}) group by all
"""

REASON_COUNTS_SQL = f"""
with d as (select distinct "partition", "offset", reasons from ({validated_sql()}) where len(reasons) > 0)
select reason, count(*) as n_messages from (select unnest(reasons) as reason from d) group by reason
"""

PARSED_SQL = f"""select topic, "partition", "offset", {FIELDS} from ({parsed_sql()})"""

PARSED_CORRUPT_SQL = f"""
select topic, "partition", "offset", {FIELDS}, {corrupt_expr()} as corrupt from ({parsed_sql()})
"""

KEYED_RECORDS_SQL = f"""
select decode(key) as key_text, "partition", "offset", {FIELDS} from ({parsed_sql()})
"""

PRICE_DOUBLE_SQL = f"""
select topic, "partition", "offset", price from ({parsed_sql('double')})
"""

VALID_RECORDS_SQL = f"""
with m as (select *, decode(value) as raw,
                  case when value is not null and json_valid(decode(value)) then decode(value) end as txt
           from product_messages where topic = 'product_events'),
p as (select *, {_permissive_text('raw')} as ptxt from m)
select topic, "partition", "offset", {', '.join(field_exprs('ptxt'))}
from p where len({reasons_expr('txt')}) = 0
"""

VALID_TIMED_SQL = VALID_RECORDS_SQL.replace('select topic, "partition", "offset",', 'select topic, "partition", "offset", "timestamp",', 1)

LATEST_STATE_SQL = f"""
with d as (select distinct store_id, product_id, count, price, "partition", "offset", "timestamp" from ({VALID_TIMED_SQL}))
select store_id, product_id,
       arg_max(count, ("timestamp", "partition", "offset")) as count,
       arg_max(price, ("timestamp", "partition", "offset")) as price,
       arg_max("partition", ("timestamp", "partition", "offset")) as "partition",
       arg_max("offset", ("timestamp", "partition", "offset")) as "offset",
       max("timestamp") as "timestamp", count(*) as n_events
from d group by store_id, product_id
"""

PREVIEW_SQL = f"""
select * from (select distinct topic, "partition", "offset", {FIELDS} from ({parsed_sql()}))
order by "partition", "offset" limit 20
"""


def sentence_expr() -> str:
    """The product sentence: parts joined by spaces (nulls skipped), then each word title-cased."""
    parts = ", ".join(f'"{a}"' for a in ["size", "ageGroup", "gender", "season", "fashionType", "brandName",
                                           "baseColor", "articleType"])
    joined = (f"concat_ws(' ', {parts}, ', price: ' || coalesce(price::varchar, ''), "
              f"', store number: ' || coalesce(store_id::varchar, ''), "
              f"', product id: ' || coalesce(product_id::varchar, ''))")
    return (f"array_to_string(list_transform(string_split({joined}, ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


CONTENT_SQL = f"""
select topic, "partition", "offset", {sentence_expr()} as content from ({PARSED_SQL})
"""


def hash_vector_expr(text: str) -> str:
    """The hashing embedding of ``text``: [a-z0-9]+ tokens of the lower-cased text into 64 buckets."""
    buckets = (f"list_transform(regexp_extract_all(lower({text}), '[a-z0-9]+'), "
               f"lambda w: (('0x' || substr(md5(w), 1, 8))::bigint % 64)::int)")
    counts = f"list_transform(range(64), lambda i: len(list_filter({buckets}, lambda x: x = i))::double)"
    return (f"case when {text} is null then null else "
            f"(select case when n > 0 then list_transform(c, lambda x: (x / n)::float) "
            f"else list_transform(c, lambda x: x::float) end "
            f"from (select c, sqrt(list_sum(list_transform(c, lambda x: x * x))) as n "
            f"from (select {counts} as c))) end")


EMBEDDED_CONTENT_SQL = f"""
select topic, "partition", "offset", {hash_vector_expr('content')} as vector from ({CONTENT_SQL})
"""

DOCUMENTS_SQL = f"""
with p as ({PARSED_SQL}), c as (select *, {sentence_expr()} as content from p)
select topic, "partition", "offset", {FIELDS}, content, {hash_vector_expr('content')} as vector from c
"""


def _json_part(name: str, kind: str) -> str:
    if kind == "string":
        return f"""case when "{name}" is not null then '"{name}":' || to_json("{name}") end"""
    return f"""case when "{name}" is not null then '"{name}":' || "{name}"::varchar end"""


SERIALIZED_SQL = f"""
select topic, "partition", "offset",
       '{{' || array_to_string(list_filter([{', '.join(_json_part(f.name, f.kind) for f in PRODUCT_SPEC.fields)}],
                                           lambda x: x is not null), ',') || '}}' as json
from ({PARSED_SQL})
"""


# Unicode white space, as trimmed by repairs and text normalisation.
SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def unwrap_expr(raw: str) -> str:
    """Plain record text from a plain, double-encoded or {schema, payload} value."""
    ok = f"json_valid({raw})"
    return (f"case when {ok} and json_type({raw}) = 'VARCHAR' then json_extract_string({raw}, '$') "
            f"when {ok} and json_type({raw}) = 'OBJECT' and json_type({raw}, '$.payload') = 'VARCHAR' "
            f"then json_extract_string({raw}, '$.payload') else {raw} end")


def repair(name: str, expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"
    return trimmed if name == "brandName" else f"lower({trimmed})"


REPLAYED_SQL = f"""
with l as (
  select topic, "partition", "offset", arg_max(value, (attempt, dead_id)) as value
  from dead_letters group by topic, "partition", "offset"),
u as (select *, case when value is null then null else {unwrap_expr('decode(value)')} end as raw from l),
t as (select *, case when raw is not null and json_valid(raw) then raw end as txt,
             {_permissive_text('raw')} as ptxt from u),
r as (select *, {reasons_expr('txt', fix=repair, empty="raw is null or length(raw) = 0")} as reasons from t)
select topic, "partition", "offset", case when len(reasons) = 0 then 'recovered' else 'dead' end as status,
       reasons, {', '.join(field_exprs('ptxt', fix=repair))}
from r
"""

PAYLOADS_SQL = f"""
select topic, "partition", "offset", case when value is null then null else {unwrap_expr('decode(value)')} end as payload
from product_messages where topic = 'product-updates'
"""

MIXED_DOCUMENTS_SQL = f"""
with p as (select topic, "partition", "offset", {FIELDS}
           from ({parsed_sql(topic='product-updates', text=f"case when value is null then null else {unwrap_expr('decode(value)')} end")})),
c as (select *, {sentence_expr()} as content from p)
select topic, "partition", "offset", {FIELDS}, content, {hash_vector_expr('content')} as vector from c
"""

ARCHIVE_SQL = """
select key, value, topic, "partition", "offset", "timestamp", timestampType from product_messages
"""

TEXT_ARCHIVE_SQL = """
select decode(key) as key_text, decode(value) as value_text, topic, "partition", "offset", "timestamp"
from product_messages
"""

RESUMED_DOCUMENTS_SQL = f"""
with c as (select "partition", arg_max(next_offset, batch_id) as resume_offset from stream_checkpoints
           where checkpoint = 'ingest-product-events' and topic = 'product_events' group by all),
d as ({DOCUMENTS_SQL})
select d.* from d left join c on d."partition" = c."partition"
where c.resume_offset is null or d."offset" >= c.resume_offset
"""

VALID_DOCUMENTS_SQL = f"""
with c as (select *, {sentence_expr()} as content from ({VALID_RECORDS_SQL}))
select topic, "partition", "offset", {FIELDS}, content, {hash_vector_expr('content')} as vector from c
"""

NEWEST_DOCUMENTS_SQL = f"""
with v as (select * from ({VALID_TIMED_SQL})),
r as (select *, row_number() over (partition by store_id, product_id
                                   order by "timestamp" desc, "partition" desc, "offset" desc) as rn from v),
c as (select *, {sentence_expr()} as content from r where rn = 1)
select store_id, product_id, count, price, size, ageGroup, gender, season, fashionType, brandName, baseColor,
       articleType, content, {hash_vector_expr('content')} as vector, "partition", "offset", "timestamp" from c
"""

FRAMED_DOCUMENTS_SQL = f"""
with f as (select topic, "partition", "offset", value from framed_messages
           where value is not null and octet_length(value) >= 5 and substr(hex(value), 1, 2) = '00'),
b as (select topic, "partition", "offset", ('0x' || substr(hex(value), 3, 8))::bigint as schema_id,
             try(decode(unhex(substr(hex(value), 11)))) as raw from f),
j as (select * from b where raw is not null and json_valid(raw) and json_type(raw) = 'OBJECT'),
p as (select topic, "partition", "offset", schema_id, {', '.join(field_exprs('raw'))} from j),
c as (select *, {sentence_expr()} as content from p)
select topic, "partition", "offset", schema_id, {FIELDS}, content, {hash_vector_expr('content')} as vector from c
"""
