"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks."""

from __future__ import annotations

from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.llm.corpus import bounded_sample, map_each_text, text_or_empty
from taxaforge.llm.crf import ChainCrf
from taxaforge.llm.html_blocks import (
    DISCUSSION,
    MAIN,
    extract_block_features,
    find_main_region,
    parse_leaf_blocks,
)
from taxaforge.llm.page_layouts import generate_pages
from taxaforge.workspace import create_literal_df

BLOCK_SEPARATOR = "\n\n"


def train_extractor(
    pages: DataFrame, max_pages: int = 300, n_layouts: int = 520
) -> ChainCrf:
    """Fit the CRF on up to ``max_pages`` sampled pages plus ``n_layouts`` synthetic pages.

    Labels come from ``main_text``, in the format returned by ``extract_main_text``. If that column
    is missing or null, they are derived from the page's ``<article>`` or ``<main>`` markup, and
    pages with neither are skipped. Pages are sampled by a hash of ``page_id``, and only their
    features and labels are collected to the driver.
    """
    sampled_ids_df = bounded_sample(pages.select("page_id"), max_pages, "page_id")
    main_text_col = F.col("main_text") if "main_text" in pages.columns else F.lit(None)
    sample_df = pages.join(F.broadcast(sampled_ids_df), "page_id", "left_semi").select(
        text_or_empty("html"), main_text_col.cast("string").alias("main_text")
    )
    layouts = generate_pages(n_layouts)
    synthetic_df = create_literal_df(
        pages.sparkSession, layouts, "text string, main_text string"
    )

    def collect_examples(labelled_df: DataFrame, limit: int) -> list:
        schema = "features array<array<string>>, labels array<int>"
        examples_df = map_each_text(
            labelled_df, _build_training_example, schema, ["main_text"]
        )
        return examples_df.orderBy(F.xxhash64("features", "labels")).take(limit)

    return ChainCrf.fit(
        collect_examples(sample_df, max_pages)
        + collect_examples(synthetic_df.coalesce(1), n_layouts)
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and ``n_blocks`` for each row.

    ``text`` contains the blocks the model labels as main content, in page order and separated by
    blank lines. ``n_blocks`` is the total number of blocks on the page.

    Pages of any size or nesting depth are parsed in full, and truncated HTML is accepted. Null or
    empty pages, and pages without main content, yield an empty text. Rows are processed
    independently, so ids and URLs may be duplicated or null. Other columns are ignored, and empty
    input yields an empty result.
    """
    html_df = pages.select("page_id", "url", text_or_empty("html"))
    return map_each_text(
        html_df,
        partial(_extract_page, model),
        "text string, n_chars long, n_blocks long",
    )


def _build_training_example(
    page: bytes, main_text: str | None
) -> tuple[list[list[str]], list[int]]:
    blocks = parse_leaf_blocks(page.decode(errors="replace"))
    features = [sorted(names) for names in extract_block_features(blocks)]
    if main_text is not None:
        main_block_texts = set(main_text.split(BLOCK_SEPARATOR))
        labels = [int(block.text in main_block_texts) for block in blocks]
    elif (main_region := find_main_region(blocks)) > {MAIN}:
        labels = [
            int(main_region.issubset(names) and DISCUSSION not in names)
            for names in features
        ]
    else:
        return [], []
    return features, labels


def _extract_page(model: ChainCrf, page: bytes) -> tuple[str, int, int]:
    blocks = parse_leaf_blocks(page.decode(errors="replace"))
    main_blocks = compress(blocks, model.decode(extract_block_features(blocks)))
    text = BLOCK_SEPARATOR.join(block.text for block in main_blocks)
    return text, len(text), len(blocks)
