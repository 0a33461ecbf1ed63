"""Record parsing for JSON string columns: feed lines and the contents of uploaded files."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kerbside.functions.parsing import pushdown_barrier
from kerbside.operators.cleaning import rejection_reasons
from kerbside.schema import FIELDS, JSON_KEYS, JSON_RECORD_SCHEMA, STRICT_JSON_OPTIONS

_BYTE_ORDER_MARK = "\ufeff"

# Randomised so that it does not collide with input data.
_END_SENTINEL = f"end{secrets.token_hex(8)}"

# Fields that remain strings, in which ``from_json`` would normalise 1e3 to 1000.0.
_LABEL_KEYS = ("Violation_ID", "Location", "Violation_Type", "Vehicle_Type")
# Also match keys containing a Unicode escape, since they may decode to a label key.
_UNQUOTED_LABEL_PATTERN = rf'(?:"(?:{"|".join(_LABEL_KEYS)})|\\u\w++)"\s*:\s*[-\d\[{{]'
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'


def is_blank(text: Column) -> Column:
    """Return whether the text is null or contains only JSON whitespace."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``payload`` into eight string fields and an ``is_record`` flag.

    A record is exactly one well-formed JSON object; all fields are null for any other line. A label
    sent as a number, array or object keeps its raw text, as it does when read from a file.
    """
    parsed = _with_parsed_records(
        lines, _wrap_in_brackets(F.col("payload")), "_records"
    )
    record = F.when(F.size("_records") == 1, F.get("_records", 0))
    has_unquoted_label = record.isNotNull() & F.col("payload").rlike(
        _UNQUOTED_LABEL_PATTERN
    )
    members = pushdown_barrier(
        F.when(has_unquoted_label, _split_object_members(F.col("payload")))
    )
    values = {key: record[key] for key in JSON_KEYS}
    values |= {
        key: F.coalesce(_extract_raw_value("_members", key), record[key])
        for key in _LABEL_KEYS
    }
    return (
        parsed.withColumn("_members", members)
        .withColumns(
            {"is_record": record.isNotNull(), **dict(zip(FIELDS, values.values()))}
        )
        .drop("_records", "_members")
    )


def audit_files(uploads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the parse status and record counts of the ``content`` of each ``file_id``.

    The status is ``empty``, ``malformed``, ``trailing`` (unread data follows the first JSON value,
    as in a line-delimited file) or ``ok``. A well-formed file is parsed only once. Columns in
    ``passthrough_cols`` are included unchanged.
    """
    content = F.ltrim("content", F.lit(_BYTE_ORDER_MARK))
    is_array = content.rlike(r"\A[ \t\r\n]*\[")
    as_array = F.when(is_array, content).otherwise(_wrap_in_brackets(content))
    parsed = _with_parsed_records(uploads, as_array, "whole")

    is_fully_parsed = F.col("whole").isNotNull() & (is_array | (F.size("whole") == 1))
    first_value = F.when(is_fully_parsed, F.col("whole")).otherwise(
        _parse_first_json_value(content)
    )
    files = parsed.select(
        "file_id",
        *passthrough_cols,
        is_blank(content).alias("is_empty"),
        is_fully_parsed.alias("is_whole"),
        first_value.alias("records"),
    )

    is_well_formed = F.coalesce(F.forall("records", F.isnotnull), F.lit(False))
    status = (
        F.when(F.col("is_empty"), "empty")
        .when(~is_well_formed, "malformed")
        .when(F.col("is_whole"), "ok")
        .otherwise("trailing")
    )
    valid_records = F.filter("records", _is_valid_record)
    return files.select(
        "file_id",
        *passthrough_cols,
        status.alias("status"),
        F.when(is_well_formed, F.size("records"))
        .otherwise(0)
        .cast("long")
        .alias("records_read"),
        F.when(is_well_formed, F.size(valid_records))
        .otherwise(0)
        .cast("long")
        .alias("records_kept"),
    )


def _split_object_members(text: Column) -> Column:
    """Split a well-formed JSON object into ``"key": value`` strings at its top-level delimiters."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        offset = state["place"] + F.length(token)
        is_delimiter = token.isin("{", ",", "}") & (
            F.greatest(depth, state["depth"]) == 1
        )
        offsets = F.when(is_delimiter, F.array_append(state["cuts"], offset)).otherwise(
            state["cuts"]
        )
        return F.struct(
            depth.alias("depth"), offset.alias("place"), offsets.alias("cuts")
        )

    def split_at_offsets(state: Column) -> Column:
        offsets = state["cuts"]
        ends = F.slice(offsets, 2, F.size(offsets))
        return F.transform(
            ends, lambda end, i: F.substring(text, offsets[i] + 1, end - offsets[i] - 1)
        )

    initial_state = F.expr(
        "struct(0 AS depth, 0 AS place, cast(array() AS array<int>) AS cuts)"
    )
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        scan_token,
        split_at_offsets,
    )


def _extract_raw_value(members_col: str, key: str) -> Column:
    """Return the raw text of the key's last value if it is a number, array or object, else null."""

    def matches_key(member: Column) -> Column:
        return F.array_contains(
            F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), key
        )

    last_match = F.try_element_at(F.filter(members_col, matches_key), F.lit(-1))
    return F.nullif(
        F.regexp_extract(last_match, r"(?s)\A[^:]*:\s*(?=[-\d\[{])(.*\S)", 1), F.lit("")
    )


def _is_valid_record(record: Column) -> Column:
    fields = record["Violation_ID"], record["Violation_Type"], record["Timestamp"]
    return rejection_reasons(*fields) == ""


def _with_parsed_records(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse ``text`` into ``output_col``, giving null unless it is exactly one well-formed array.

    ``from_json`` ignores anything after the first value and returns partial results for malformed
    input. Wrapping the text in an envelope detects both cases: trailing text displaces the end
    sentinel, and malformed input populates the corrupt record column.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['),
        text,
        F.lit(f',[{{"Location":"{_END_SENTINEL}"}}]]}}'),
    )
    schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(ArrayType(JSON_RECORD_SCHEMA)))
        .add("damage", "string")
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    parsed = df.withColumn(
        output_col, pushdown_barrier(F.from_json(wrapped, schema, options))
    )

    arrays = F.col(output_col)[_END_SENTINEL]
    has_sentinel = F.get(F.get(arrays, 1), 0)["Location"] == _END_SENTINEL
    return parsed.withColumn(
        output_col,
        F.when(F.isnull(f"{output_col}.damage") & has_sentinel, F.get(arrays, 0)),
    )


def _wrap_in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _parse_first_json_value(content: Column) -> Column:
    """Return the records in the first JSON value, or null if that value is malformed."""
    # An empty struct schema rules out partial results, so any malformed value parses to null.
    syntax_check = F.from_json(content, ArrayType(StructType()), STRICT_JSON_OPTIONS)
    return F.when(
        syntax_check.isNotNull(),
        F.from_json(content, ArrayType(JSON_RECORD_SCHEMA), STRICT_JSON_OPTIONS),
    )
