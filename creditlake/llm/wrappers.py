"""Extract the main text of web pages by wrapper induction: what all pages of a site share is its template.

For each host the page with the fewest blocks is the reference. All pages of the host are aligned with
it, tree by tree, and texts that stay the same are the template; texts that vary fill its slots and
are content. Adverts, menus and the like vary too, so what a page itself marks as such
is left out first, and if it marks an article, the content is taken from there.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from creditlake.llm.texts import slices
from creditlake.llm.trees import Page, equal_texts, texts_of
from creditlake.plans.storage import stored

FEWEST_PAGES = 5
SHARE = 0.8

_OTHERS = -1


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): (page_id, url, text, n_chars).

    Blocks follow each other in page order, one a line, with character references decoded and white space
    reduced to single spaces. A null or empty page, or one with nothing but template, has the empty text. Other
    columns are ignored, and repeated rows stay.

    A text belongs to a host's template if it is the same on ``SHARE`` of the pages that differ
    from the reference in most of their text, and these are ``FEWEST_PAGES`` at least. So copies of one
    article don't make it a template, and small hosts, like pages without a url, have none.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    templates = _templates(rows.select("html", "host").where("host is not null"))
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "tree", "fixed").mapInArrow(
        _extracted, pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    )


def _templates(rows: DataFrame) -> DataFrame:
    """For each host that has a template, the reference's tree and the numbers of its texts that stay the same."""
    trees = stored(rows.mapInArrow(_as_trees, "host string, blocks long, tree string"))
    references = trees.groupBy("host").agg(F.min_by("tree", F.struct("blocks", "tree")).alias("tree"), F.count("*").alias("pages"))
    references = stored(references.where(F.col("pages") > FEWEST_PAGES).select("host", F.col("tree").alias("reference")))
    shared = trees.join(references, "host").select("host", "tree", "reference").mapInArrow(_shared_texts, "host string, number long, pages long")
    counts = shared.groupBy("host", "number").agg(F.sum("pages").alias("pages"))
    others = counts.where(F.col("number") == _OTHERS).select("host", F.col("pages").alias("others"))
    fixed = (
        counts.where(F.col("number") != _OTHERS).join(others, "host")
        .where((F.col("others") >= FEWEST_PAGES) & (F.col("pages") >= SHARE * F.col("others")))
        .groupBy("host").agg(F.collect_list("number").alias("fixed"))  # at most the texts of one page
    )
    return stored(references.join(fixed, "host").select("host", F.col("reference").alias("tree"), "fixed"))


def _as_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        pages = [Page(html or "") for html in batch.column("html").to_pylist()]
        trees = [json.dumps(page.tree, separators=(",", ":")) for page in pages]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([len(page.texts) for page in pages], pa.int64()), pa.array(trees, pa.string())], names=["host", "blocks", "tree"]
        )


def _shared_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count for each host the pages that are no copies of the reference, and those that share each of its texts."""
    for batch in slices(batches, "tree"):
        counts: Counter = Counter()
        for host, tree, reference in zip(*[batch.column(name).to_pylist() for name in ("host", "tree", "reference")]):
            tree, reference = json.loads(tree), json.loads(reference)
            lengths = {number: length for _, number, length in texts_of(reference)}
            numbers = [number for number, _ in equal_texts(reference, tree)]
            if 2 * sum(lengths[number] for number in numbers) <= max(sum(text[2] for text in texts_of(tree)), sum(lengths.values())):
                counts.update([(host, _OTHERS), *[(host, number) for number in numbers]])
        columns = [[key[0] for key in counts], [key[1] for key in counts], list(counts.values())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["host", "number", "pages"]
        )


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [_main_text(*row) for row in zip(*[batch.column(name).to_pylist() for name in ("html", "tree", "fixed")])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def _main_text(html: str | None, reference: str | None, fixed: list[int] | None) -> str:
    page = Page(html or "")
    template = set()
    if reference:
        same = set(fixed)
        template = {number for of, number in equal_texts(json.loads(reference), page.tree) if of in same}
    wanted = any(page.in_article)
    return "\n".join(
        text for number, text in enumerate(page.texts) if page.in_article[number] >= wanted and number not in template
    )
