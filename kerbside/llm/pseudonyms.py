"""Replace PII in text with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value, and the mapping is one-to-one. Equal values
therefore stay linked across documents and runs without a lookup table or a shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.corpus import sanitise_text
from kerbside.llm.feistel import FeistelCipher
from kerbside.llm.personal_formats import FORMATS, PiiFormat

# Every PII format contains one of these characters and extends at most `_PII_CONTEXT_CHARS` from it.
_PII_HINT_PATTERN = "[0-9@]"
_PII_CONTEXT_CHARS = 600
_PII_HINT_RUNS = re.compile(
    rf"{_PII_HINT_PATTERN}(?:.{{0,{2 * _PII_CONTEXT_CHARS}}}{_PII_HINT_PATTERN})*",
    re.DOTALL,
)

# No-break spaces, thin spaces, hyphens and dashes used as number separators in typeset text.
_UNICODE_SPACE = re.compile("[\u00a0\u2007\u2009\u202f]")
_UNICODE_HYPHEN = re.compile("[\u2010\u2011\u2012]")

_REPLACED_SCHEMA = "array<struct<kind: string, start: int, length: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
)


def pseudonymise(
    documents: DataFrame, key: bytes, *, reverse: bool = False
) -> DataFrame:
    """Pseudonymise ``text`` and list the ``replaced`` spans (``kind``, ``start``, ``length``).

    Card numbers, IBANs, social security and phone numbers, IP and e-mail addresses and dates are
    replaced with other valid values in the same format. Invalid values, such as a wrong check digit
    or 30 February, are left unchanged. With ``reverse``, the same key restores the original values.

    Offsets are zero-based character positions in the output text. Each input row produces one
    output row. An existing ``replaced`` column is overwritten and other columns are unchanged.
    Null text stays null, with an empty span list. Long texts are scanned in full, duplicate rows
    produce identical output, and empty input returns no rows.
    """
    cipher = FeistelCipher(key, reverse=reverse)

    @F.arrow_udf(f"struct<text: string, replaced: {_REPLACED_SCHEMA}>")
    def replace_pii_udf(texts: pa.Array) -> pa.Array:
        rows = [
            replace_pii(text, cipher) if text else (None, [])
            for text in texts.to_pylist()
        ]
        return pa.array(
            rows, pa.struct({"text": pa.string(), "replaced": _SPANS_ARROW_TYPE})
        )

    # Only send texts that may contain PII to the Python worker.
    result = replace_pii_udf(
        F.when(F.col("text").rlike(_PII_HINT_PATTERN), sanitise_text())
    )
    return documents.withColumns(
        {
            "text": F.coalesce(result["text"], F.col("text")),
            "replaced": result["replaced"],
        }
    )


def replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and the (kind, start, length) of each replacement."""
    parts, spans, in_pos, out_pos = [], [], 0, 0
    normalised = _UNICODE_HYPHEN.sub("-", _UNICODE_SPACE.sub(" ", text))
    for start, end, kind, pseudonym in sorted(_find_replacements(normalised, cipher)):
        separators = (text[i] for i in range(start, end) if normalised[i] in " -")
        parts += [
            text[in_pos:start],
            re.sub("[ -]", lambda _: next(separators), pseudonym),
        ]
        spans.append((kind, out_pos + start - in_pos, len(pseudonym)))
        in_pos, out_pos = end, out_pos + start - in_pos + len(pseudonym)
    return "".join([*parts, text[in_pos:]]), spans


def _find_replacements(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym), skipping spans already matched by an earlier format."""
    runs = _PII_HINT_RUNS.finditer(text)
    search_spans = [
        (max(run.start() - _PII_CONTEXT_CHARS, 0), run.end() + _PII_CONTEXT_CHARS)
        for run in runs
    ]
    for fmt in FORMATS:
        unmatched_spans = []
        for pos, end_pos in search_spans:
            for start, end, pseudonym in _find_format_matches(
                fmt, text, pos, end_pos, cipher
            ):
                yield start, end, fmt.kind, pseudonym
                unmatched_spans.append((pos, start))
                pos = end
            unmatched_spans.append((pos, end_pos))
        search_spans = unmatched_spans


def _find_format_matches(
    fmt: PiiFormat, text: str, pos: int, end_pos: int, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str]]:
    while match := fmt.pattern.search(text, pos, end_pos):
        start = match.start()
        # A greedy match may be a valid value plus trailing words, so trim them and retry.
        while match and not (pseudonym := fmt.pseudonym(match[0], cipher)):
            match = fmt.pattern.fullmatch(text, start, start + match[0].rfind(" "))
        if match:
            yield start, match.end(), pseudonym
        pos = match.end() if match else start + 1
