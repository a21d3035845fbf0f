"""Token counts per section or field that sum to the count for the full text.

Encoding each section separately yields different tokens from those a model will see, because tokens can cross
boundaries. Instead, each text is encoded once, and its tokens are matched to sections by character span.
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.llm.rows import cache_per_worker, text_or_empty, with_arrow_columns
from quarterclose.llm.tokenizing import BYTE_BPE_PATTERN, SpanEncoder
from quarterclose.llm.words import to_list_array, run_ids, run_sums, run_offsets
from quarterclose.operators.frames import column_named

# A token that crosses a boundary is attributed to the section containing its first character, its last character,
# or the most characters. With "most", ties go to the earliest section.
ATTRIBUTION_RULES = ("first", "last", "most")

_COUNTS_SCHEMA = """
    n_tokens bigint, n_crossing bigint, n_outside bigint,
    sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint>>"""


def line_sections(text: Column | str = "text") -> Column:
    """Return one section per line, including its trailing newline, named by its zero-based line number."""
    lines = F.regexp_extract_all(text, F.lit("[^\n]*\n|[^\n]+"), 0)
    return F.transform(
        lines, lambda line, index: _section_struct(index.cast("string"), F.length(line))
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate fields and return the text and its sections. Each section includes its trailing separator."""
    suffixes = [separator] * (len(fields) - 1) + [""]
    parts = [
        F.concat(text_or_empty(column_named(name)), F.lit(suffix))
        for name, suffix in zip(fields, suffixes)
    ]
    return F.concat(*parts), F.array(
        *[
            _section_struct(F.lit(name), F.length(part))
            for name, part in zip(fields, parts)
        ]
    )


def count_tokens(
    documents: DataFrame,
    rank_file: str | Path,
    text: Column | str = "text",
    sections: Column | str | None = None,
    rule: str = "most",
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Add each row's ``n_tokens``, and its ``sections`` with their ``name``, ``start``, ``end`` and ``n_tokens``.

    Sections are given as an array of ``name`` and ``length`` in code points, are contiguous from the start of the
    text, and default to its lines. ``n_crossing`` counts tokens that span multiple sections; they are attributed by
    ``rule``, one of ``ATTRIBUTION_RULES``. Text after the last section is an extra section, counted in ``n_outside``.

    Every token is counted exactly once, and rows are processed independently. Null text and null sections are treated
    as empty, a null or negative length is treated as 0, and sections are clipped to the end of the text.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}."
        )
    get_encoder = cache_per_worker(
        documents.sparkSession, SpanEncoder, Path(rank_file).read_bytes(), pattern
    )

    def count_batch(texts: pa.Array, section_lists: pa.Array) -> list:
        n_sections = section_lists.value_lengths().fill_null(0).to_numpy()
        names, lengths = section_lists.flatten().flatten()
        lengths = np.maximum(lengths.fill_null(0).to_numpy(), 0)
        text_indices = run_ids(n_sections)
        doc_texts = texts.to_pylist()
        n_chars = np.array(list(map(len, doc_texts)), np.int64)[text_indices]
        starts = (
            run_offsets(lengths)
            - run_offsets(run_sums(lengths, n_sections))[text_indices]
        )
        starts, ends = np.minimum(starts, n_chars), np.minimum(
            starts + lengths, n_chars
        )

        ends_by_text = np.split(ends, np.cumsum(n_sections)[:-1])
        results = [
            attribute_tokens(*get_encoder().spans(doc_text), section_ends, rule)
            for doc_text, section_ends in zip(doc_texts, ends_by_text)
        ]
        counts_by_text, n_crossing = zip(*results)
        section_columns = [
            names,
            starts,
            ends,
            np.concatenate([counts[:-1] for counts in counts_by_text]),
        ]
        return [
            [counts.sum() for counts in counts_by_text],
            n_crossing,
            [counts[-1] for counts in counts_by_text],
            to_list_array(
                pa.StructArray.from_arrays(
                    section_columns, ["name", "start", "end", "n_tokens"]
                ),
                n_sections,
            ),
        ]

    sections = line_sections(text) if sections is None else sections
    typed_sections = F.transform(
        sections,
        lambda section: _section_struct(
            section["name"].cast("string"), section["length"]
        ),
    )
    return with_arrow_columns(
        documents, count_batch, _COUNTS_SCHEMA, text_or_empty(text), typed_sections
    )


def attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, section_ends: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return token counts per section (plus one for trailing text) and the number of boundary-crossing tokens."""
    first_section = section_ends.searchsorted(starts, "right")
    last_section = section_ends.searchsorted(ends - 1, "right")
    crossing_tokens = np.flatnonzero(first_section < last_section)
    assigned_section = last_section if rule == "last" else first_section
    for token in crossing_tokens if rule == "most" else ():
        overlaps = np.diff(
            [
                starts[token],
                *section_ends[first_section[token] : last_section[token]],
                ends[token],
            ]
        )
        assigned_section[token] += overlaps.argmax()
    return np.bincount(assigned_section, minlength=len(section_ends) + 1), len(
        crossing_tokens
    )


def _section_struct(name: Column, length: Column) -> Column:
    return F.struct(name.alias("name"), length.cast("bigint").alias("length"))
