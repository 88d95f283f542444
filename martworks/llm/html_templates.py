"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

1. A token's *occurrence vector* holds its count on each page of its host. Frequent tokens with the same
   vector form an equivalence class.
2. A class is valid if its tokens always appear in the same order and it nests within the other classes.
   The hierarchy of valid classes is the host's template.
3. The remaining text in the template's elements fills its *slots*, from which the article is selected.

All statistics are distributed aggregations over a host's pages, so no task has to load all of them at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from martworks.llm.batches import Columns, map_slices
from martworks.llm.bloom import BloomFilter
from martworks.llm.html_articles import MIN_PROSE_SHARE, Template
from martworks.llm.html_pages import KIND, ROLE_SHIFT, START, Page
from martworks.operators.joins import lookup
from martworks.sources.scratch import materialize, materialized

MAX_BROADCAST_TOKENS = 1_000_000

_SLOTS = "array<struct<token: long, prose: long, chars: long, content: int>>"
_OUTLINES = f"host string, page long, tokens array<long>, slots {_SLOTS}"
_SIGHTINGS = "host string, vector long, parent long, pages long, broken long"
_HOST = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
# Tolerate a few malformed pages so that they do not invalidate a large host's template.
_MAX_BROKEN_SHARE = 0.05
# A slot is boilerplate if its distinct values occur at least this many times on average.
_STOCK_REPEATS = 3

_Decoded = TypeVar("_Decoded")


class _EquivalenceClass(NamedTuple):
    """Sortable key of an equivalence class. When two classes interleave, the lower one is marked as broken."""

    support: int
    size: int
    vector: int


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_page_fraction: float = 0.05
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from ``html`` for each input row.

    Character references are decoded, and the article's blocks and words are joined by single spaces. Null,
    empty and boilerplate-only pages produce empty text. Pages without a URL are grouped under one host.
    A class must occur on at least ``min_pages`` distinct pages and ``min_page_fraction`` of its host's pages.
    Duplicate pages, including duplicate rows, count once.
    """
    url, markup = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in ("url", "html")
    )
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        lower(regexp_extract(url, _HOST, 1)).alias("host"),
        markup.alias("html"),
    )
    templates = infer_templates(pages_with_host, min_pages, min_page_fraction)
    return map_slices(
        _with_classes(pages_with_host, templates),
        _extract_batch,
        "page_id long, url string, text string",
    )


def infer_templates(
    pages: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    """Infer the template of each ``host`` from its ``html``, returning one row per valid equivalence class.

    ``vector`` is a hash of the class's occurrence vector and ``parent`` is that of its enclosing class.
    ``support`` is its page count and ``total`` its occurrence count. ``tokens`` are in page order, and those
    that start a slot carry the slot's average ``prose`` and its boilerplate flag, ``is_stock``.
    """
    parsed = map_slices(pages.select("host", "html"), _build_outlines, _OUTLINES)
    deduplicated = parsed.groupBy("host", "page").agg(
        F.min(struct("tokens", "slots")).alias("outline")
    )
    with materialized(deduplicated.select("host", "page", "outline.*")) as outlines:
        frequent_tokens = _frequent_tokens(outlines, min_pages, min_page_fraction)
        classes = materialize(
            _equivalence_classes(
                lookup(frequent_tokens, _slot_statistics(outlines), ["token"])
            )
        )
        nested = classes.join(_infer_nesting(outlines, classes), ["host", "vector"])
        return materialize(
            nested.where(col("broken") <= _MAX_BROKEN_SHARE * col("support")).drop(
                "broken"
            )
        )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    tag_cache = {}
    for markup, host in zip(batch["html"].to_pylist(), batch["host"].to_pylist()):
        yield Page(markup, host, tag_cache)


def _build_outlines(batch: pa.RecordBatch) -> Columns:
    """Summarize each page as a content hash, its tokens and per-role slot statistics, dropping the text."""
    hashes, tokens, slots = [], [], []
    for page in _parse_pages(batch):
        stats_by_role = defaultdict(lambda: (0, 0, 0))
        for block in page.blocks:
            if not (element := page.elements[block.element]).is_furniture:
                prose, chars, content_hash = stats_by_role[element.role]
                content_hash = (content_hash + block.token) % (2**31 - 1)
                stats_by_role[element.role] = (
                    prose + block.prose,
                    chars + len(block.text),
                    content_hash,
                )
        hashes.append(
            xxhash.xxh3_64_intdigest(repr(list(stats_by_role.values())).encode()) >> 1
        )
        tokens.append(page.tokens)
        slots.append([(role, *stats) for role, stats in stats_by_role.items()])
    return {"host": batch["host"], "page": hashes, "tokens": tokens, "slots": slots}


def _frequent_tokens(
    outlines: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    """Compute the occurrence vectors of each host's frequent tokens.

    The rows per host are bounded by its average tokens per page divided by ``min_page_fraction``.
    """
    supports = (
        outlines.select(explode(array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .count()
    )
    bloom_filter = BloomFilter.of(
        materialize(supports.where(col("count") >= min_pages)), "token"
    )
    all_occurrences = outlines.select(
        "host", "page", posexplode("tokens").alias("place", "token")
    )
    occurrences, _ = bloom_filter.split(all_occurrences, "token")
    per_page = occurrences.groupBy("host", "page", "token").agg(
        count("*").alias("count"), F.min("place").alias("place")
    )
    vectors = per_page.groupBy("host", "token").agg(
        bit_xor(xxhash64("page", "count")).alias("vector"),
        count("*").alias("support"),
        F.sum("count").alias("total"),
        F.sum("place").alias("place"),
    )
    with_page_count = lookup(
        vectors.where(col("support") >= min_pages),
        outlines.groupBy("host").count(),
        ["host"],
    )
    return with_page_count.where(col("support") >= min_page_fraction * col("count"))


def _slot_statistics(outlines: DataFrame) -> DataFrame:
    is_repetitive = count_distinct("content") * _STOCK_REPEATS <= count("*")
    is_menu = F.sum("prose") < MIN_PROSE_SHARE * F.sum("chars")
    slots = outlines.select(inline("slots")).groupBy("token")
    return slots.agg(
        avg("prose").alias("prose"), (is_repetitive | is_menu).alias("is_stock")
    )


def _equivalence_classes(tokens: DataFrame) -> DataFrame:
    class_keys = ["host", "vector", "support", "total"]
    member = struct("place", "token", "prose", "is_stock")
    roles = tokens.groupBy(*class_keys, shiftright("token", ROLE_SHIFT)).agg(
        collect_list(member).alias("tokens")
    )
    # Exclude recurring text with no tags of its own: it is shared content, such as a quoted paragraph.
    with_markup = roles.where(f"exists(tokens, t -> t.token & {KIND} = {START})")
    return with_markup.groupBy(*class_keys).agg(
        sort_array(flatten(collect_list("tokens"))).alias("tokens")
    )


def _infer_nesting(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each class's most frequent ``parent`` and the number of pages on which it is ``broken``."""
    occurrences = map_slices(
        _with_classes(outlines.select("host", "tokens"), classes),
        _count_class_occurrences,
        _SIGHTINGS,
    )
    per_parent = occurrences.groupBy("host", "vector", "parent").agg(
        F.sum("pages").alias("pages"), F.sum("broken").alias("broken")
    )
    return per_parent.groupBy("host", "vector").agg(
        F.max(struct("pages", "parent"))["parent"].alias("parent"),
        F.sum("broken").alias("broken"),
    )


def _with_classes(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Join each page to its host's ``classes``, using a broadcast join if they fit and a skew join otherwise."""
    per_host = classes.groupBy("host").agg(
        collect_list(struct(*classes.drop("host").columns)).alias("classes")
    )
    can_broadcast = (
        classes.agg(F.sum(F.size("tokens"))).first()[0] or 0
    ) <= MAX_BROADCAST_TOKENS
    return lookup(pages, broadcast(per_host) if can_broadcast else per_host, ["host"])


def _decode_host_classes(
    batch: pa.RecordBatch, decode: Callable[[list[dict]], _Decoded]
) -> Iterator[_Decoded]:
    """Yield the decoded classes for each row, caching them by host."""
    cache = {}
    for row_idx, host in enumerate(batch["host"].to_pylist()):
        if host not in cache:
            cache[host] = decode(batch["classes"][row_idx].as_py() or [])
        yield cache[host]


def _index_token_ranks(classes: list[dict]) -> dict[int, tuple[_EquivalenceClass, int]]:
    """Map each token to its equivalence class and its rank within that class."""
    return {
        member["token"]: (
            _EquivalenceClass(
                eq_class["support"], len(eq_class["tokens"]), eq_class["vector"]
            ),
            rank,
        )
        for eq_class in classes
        for rank, member in enumerate(eq_class["tokens"])
    }


def _check_page_nesting(
    tokens: Iterable[tuple[_EquivalenceClass, int]],
) -> tuple[dict[_EquivalenceClass, int | None], set[_EquivalenceClass]]:
    """Return each class's parent vector on one page, and the classes that are out of order or interleaved."""
    next_ranks, parents, broken = {}, {}, set()
    for eq_class, rank in tokens:
        innermost = next(reversed(next_ranks), None)
        if eq_class not in next_ranks:
            parents.setdefault(eq_class, innermost and innermost.vector)
        elif innermost != eq_class:
            broken.add(min(innermost, eq_class))
        if next_ranks.get(eq_class, 0) != rank:
            broken.add(eq_class)
        next_ranks[eq_class] = rank + 1
        if rank + 1 == eq_class.size:
            del next_ranks[eq_class]
    return parents, broken


def _count_class_occurrences(batch: pa.RecordBatch) -> Columns:
    page_counts, broken_counts = Counter(), Counter()
    for host, tokens, ranks in zip(
        batch["host"].to_pylist(),
        batch["tokens"],
        _decode_host_classes(batch, _index_token_ranks),
    ):
        parents, broken = _check_page_nesting(
            filter(None, map(ranks.get, tokens.values.to_numpy().tolist()))
        )
        for eq_class, parent in parents.items():
            page_counts[host, eq_class.vector, parent] += 1
            broken_counts[host, eq_class.vector, parent] += eq_class in broken
    key_columns = {
        name: [key[i] for key in page_counts]
        for i, name in enumerate(("host", "vector", "parent"))
    }
    return {
        **key_columns,
        "pages": list(page_counts.values()),
        "broken": list(broken_counts.values()),
    }


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    texts = [
        template.article(page)
        for page, template in zip(
            _parse_pages(batch), _decode_host_classes(batch, Template.of)
        )
    ]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
