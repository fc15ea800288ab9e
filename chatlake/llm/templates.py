"""Extract the main text of web pages by inferring the template of each host.

Tokens that a template emits together occur equally often on every page, so they have the same
*occurrence vector*. Large, frequent equivalence classes of such tokens that are ordered and properly
nested form the template, and the gaps between their tokens are its slots (Arasu and Garcia-Molina,
"Extracting structured data from web pages", 2003).

Each vector is aggregated incrementally into a fingerprint, so no task has to hold all pages of a host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    exists,
    isnotnull,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chatlake.llm.articles import main_text, text_weights
from chatlake.llm.markup import parse_page
from chatlake.llm.slots import Template, slot_weights
from chatlake.llm.tables import (
    input_column,
    prefix_input_columns,
    store,
    stores_only_result,
    restore_input_columns,
)

# A class of just a start tag and an end tag only wraps content of its parent's slot.
_MIN_CLASS_SIZE = 3
_MAX_BROKEN_SHARE = 0.1
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)


@stores_only_result
def deduce_templates(
    pages: DataFrame, /, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Infer the valid token ``classes`` and the text ``slots`` of each ``host`` from pages ``(url, html)``.

    A class must occur on at least ``min_pages`` distinct pages and ``min_share`` of the host's pages. This also
    bounds the template size to the average number of tokens per page divided by ``min_share``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share lies between 0 and 1")
    host_pages = pages.select(
        _host_id().alias("host"), xxhash64("html").alias("page"), "html"
    ).filter(isnotnull("host"))
    schema = "host bigint, page bigint, tokens array<bigint>, weights array<bigint>, counts array<bigint>"
    outlines = store(
        host_pages.mapInArrow(_build_page_outlines, schema).dropDuplicates(
            ["host", "page"]
        )
    )
    page_counts = store(outlines.groupBy("host").agg(count("*").alias("pages")))
    classes = store(
        _find_equivalence_classes(outlines, page_counts, min_pages, min_share)
    )

    violations = _compute_template_stats(
        outlines, store(_group_classes_by_host(classes))
    ).select("host", col("token").alias("first"), "broken")
    candidates = classes.withColumn("first", col("tokens")[0]).join(
        violations, ["host", "first"], "left"
    )
    valid_classes = store(
        _group_classes_by_host(
            candidates.filter(
                zeroifnull("broken") <= _MAX_BROKEN_SHARE * col("support")
            )
        )
    )

    slot = struct("token", ceil(col("weight") / col("pages")).alias("weight"))
    slots = (
        _compute_template_stats(outlines, valid_classes)
        .filter("weight > 0")
        .join(page_counts, "host")
    )
    return valid_classes.join(
        slots.groupBy("host").agg(collect_list(slot).alias("slots")), "host"
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add ``text`` to pages ``(url, html)``: the article's blocks, with entities decoded, joined by single spaces.

    If ``templates`` is omitted, they are inferred from the pages. Template boilerplate is dropped, as are
    slots outside the article and elements whose tag or name marks them as menus, adverts, comments or
    similar. A page without a host or template is extracted using only its own markup.

    Returns one row per input row. Null, empty and textless pages yield an empty string; long pages are not truncated.
    Duplicate pages count once towards a template, and ties in slot weight go to the first slot. Empty input gives
    empty output. Other columns are preserved, but an existing ``text`` column is overwritten.
    """
    templates = deduce_templates(pages) if templates is None else templates
    text = arrow_udf(_extract_texts, "string")(
        input_column("html"), "host", "classes", "slots"
    )
    return restore_input_columns(
        prefix_input_columns(pages, host=_host_id()).join(templates, "host", "left"),
        text=text,
    )


def _host_id() -> Column:
    """Return a hash of the hostname in ``url``, or null if there is none."""
    hostname = lower(regexp_extract("url", _HOST_PATTERN, 1))
    return when(hostname != "", xxhash64(hostname))


def _build_page_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's tokens, their weights, and the count of each distinct token in order of first appearance."""
    for batch in batches:
        column_values = {"tokens": [], "weights": [], "counts": []}
        for html in batch["html"]:
            pieces = parse_page(html.as_py())
            column_values["tokens"].append(tokens := [piece.token for piece in pieces])
            column_values["weights"].append(text_weights(pieces))
            column_values["counts"].append(list(Counter(tokens).values()))
        columns = {
            name: pa.array(values, pa.list_(pa.int64()))
            for name, values in column_values.items()
        }
        yield pa.record_batch({"host": batch["host"], "page": batch["page"], **columns})


def _find_equivalence_classes(
    outlines: DataFrame, page_counts: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Find large, frequent equivalence classes. Those without a tag are widely quoted passages and are excluded."""
    token_counts = arrays_zip(array_distinct("tokens").alias("token"), "counts")
    occurrences = outlines.select(
        "host", "page", posexplode(token_counts).alias("place", "seen")
    )
    vectors = occurrences.groupBy("host", "seen.token").agg(
        bit_xor(xxhash64("page", "seen.counts")).alias("vector"),
        count("*").alias("support"),
        F.sum("place").alias("place"),
    )
    frequent = vectors.filter(col("support") >= min_pages).join(page_counts, "host")
    frequent = frequent.filter(col("support") >= min_share * col("pages"))
    ordered_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    classes = frequent.groupBy("host", "vector", "support").agg(
        ordered_tokens.alias("tokens")
    )
    return classes.filter(
        (size("tokens") >= _MIN_CLASS_SIZE)
        & exists("tokens", lambda token: token % 2 == 0)
    )


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    ranked_classes = sort_array(
        collect_list(struct("support", size("tokens"), "tokens")), asc=False
    )
    return classes.groupBy("host").agg(ranked_classes["tokens"].alias("classes"))


def _compute_template_stats(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Per host and ``token``, sum the next slot's ``weight`` and the violations (``broken``) of the class it starts."""
    pages = outlines.select("host", "tokens", "weights").join(templates, "host")
    partial_stats = pages.mapInArrow(
        _compute_partial_template_stats,
        "host bigint, token bigint, weight bigint, broken bigint",
    )
    return partial_stats.groupBy("host", "token").agg(
        F.sum("weight").alias("weight"), F.sum("broken").alias("broken")
    )


def _compute_partial_template_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates, weight_sums, violations = {}, Counter(), Counter()
        for row, host in enumerate(batch["host"].to_pylist()):
            if host not in templates:
                templates[host] = Template(batch["classes"][row].as_py())
            tokens, weights = (
                batch[name][row].values.to_numpy().tolist()
                for name in ("tokens", "weights")
            )
            slots, invalid_classes = templates[host].fit(tokens)
            weight_sums.update(
                {
                    (host, token): total
                    for token, total in slot_weights(tokens, slots, weights).items()
                }
            )
            violations.update(
                (host, templates[host].classes[class_index][0])
                for class_index in invalid_classes
            )
        rows = [
            (*key, weight_sums[key], violations[key])
            for key in weight_sums.keys() | violations.keys()
        ]
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows))), names=["host", "token", "weight", "broken"]
            )


def _extract_texts(
    pages: pa.Array, hosts: pa.Array, classes: pa.Array, slots: pa.Array
) -> pa.Array:
    templates, texts = {}, []
    for row, host in enumerate(hosts.to_pylist()):
        if host not in templates:
            weights = {
                slot["token"]: slot["weight"] for slot in slots[row].as_py() or []
            }
            templates[host] = Template(classes[row].as_py() or [], weights)
        texts.append(main_text(parse_page(pages[row].as_py()), templates[host]))
    return pa.array(texts, pa.string())
