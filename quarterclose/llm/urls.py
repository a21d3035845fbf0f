"""URL filtering with a small set of host and path rules, followed by an arbitrarily large blocklist.

A blocked Bloom filter (Putze, Sanders and Singler, 2007) built from the blocklist is broadcast to every task and
rules out most URLs without a shuffle. Only candidate matches are shuffled for an exact hash join with the blocklist.
"""

import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterclose.llm.rows import nest_columns, text_or_empty, unnest_columns
from quarterclose.operators.frames import with_columns_no_inline, require_columns
from quarterclose.operators.joins import skew_safe_join
from quarterclose.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# 16 bits per blocklisted URL gives a false positive rate of about 0.1%.
BITS_PER_URL = 16
# Caps the bit array at 32 MiB. A larger blocklist raises the false positive rate but does not change the result.
MAX_BLOCKS = 2**19

# A block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
_URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/es/``."""
        return self.host + self.path


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, and duplicate or trailing
    slashes. Also percent-decodes the path, lowercases the host and sorts the query parameters.
    """
    trimmed = F.btrim(url, F.lit(string.whitespace))
    host, path, query = (
        F.regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(F.lower(host), r"^www\.|\.?(:80|:443)?\z", "")
    path = F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
    parameters = F.filter(
        F.split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), "(?s)^(?=.)", "?"
    )
    return F.concat(
        F.nullif(host, F.lit("")), F.regexp_replace(path, r"/(?=/|\z)", ""), query
    )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed``. Both inputs require a ``url`` column.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows it up to ``?`` or ``#``. The longest matching rule sets the verdict, and block rules win ties. If no rule
    matches, a URL is blocked when its canonical form matches that of a blocklisted URL.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Null and blank URLs never
    match the blocklist. Duplicate pages are preserved, and duplicate blocklist entries have no effect.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"A rule needs a host, and {ALLOW} or {BLOCK} as its verdict.")
    blocked_urls = require_columns(blocklist, ["url"]).select(
        canonicalize_url("url").alias("canonical")
    )
    blocked_urls = materialize(blocked_urls.distinct()).dropna()
    nested = nest_columns(require_columns(pages, ["url"]), url=text_or_empty("url"))
    probed = probe_bloom_filter(
        with_columns_no_inline(nested, {"canonical": canonicalize_url("url")}),
        blocked_urls,
        bits_per_url,
        max_blocks,
    )

    candidates = probed.filter("is_possible")
    confirmed = (
        candidates.select("canonical")
        .distinct()
        .join(blocked_urls.hint("shuffle_hash"), "canonical", "left_semi")
    )
    flagged = skew_safe_join(
        candidates,
        confirmed.withColumn("is_listed", F.lit(True)),
        ["canonical"],
        "left",
    )
    all_pages = flagged.unionByName(
        probed.filter(~F.col("is_possible")), allowMissingColumns=True
    )

    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    with_rule = all_pages.withColumns({"host": host, "path": path}).withColumn(
        "rule", _match_longest_rule(rules)
    )
    is_listed = F.col("is_listed").isNotNull()
    verdict = F.coalesce("rule.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW))
    outputs = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule.name")}
    return unnest_columns(
        with_rule, outputs | {"verdict": verdict, "is_listed": is_listed}
    )


def probe_bloom_filter(
    df: DataFrame,
    blocked_urls: DataFrame,
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``is_possible``, which is true for every blocklisted ``canonical`` URL and for a few false positives."""
    n_blocks = min(
        max_blocks,
        blocked_urls.count() * bits_per_url // (64 * len(_BLOOM_WORD_COLUMNS)) + 1,
    )
    hashes = {
        "block": F.pmod(F.xxhash64("canonical"), F.lit(n_blocks)),
        "bits": F.xxhash64("canonical", F.lit(1)),
    }
    masks = {
        word: F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))")
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    blocks = (
        blocked_urls.withColumns(hashes)
        .groupBy("block")
        .agg(*[F.bit_or(masks[word]).alias(word) for word in _BLOOM_WORD_COLUMNS])
    )
    all_bits_set = reduce(
        and_, [F.col(word).bitwiseAND(masks[word]) != 0 for word in _BLOOM_WORD_COLUMNS]
    )
    joined = df.withColumns(hashes).join(
        F.broadcast(materialize(blocks)), "block", "left"
    )
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("is_possible")
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null if none does."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
