"""Extract the main text of web pages by classifying text blocks (based on Kohlschütter, Fankhauser and Nejdl, 2010).

A decision tree classifies each block using its enclosing markup and the word count and link density of the block and
its two neighbours. Pages are processed independently, so no shuffle is needed.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtraffic.llm.batches import as_bytes, chunked_udf, sizes_to_offsets
from airtraffic.llm.html_blocks import compute_block_features, extract_text_blocks
from airtraffic.llm.html_examples import build_labelled_blocks
from airtraffic.llm.trees import TreeBuilder, Tree


def fit_block_classifier(
    labelled_pages: DataFrame | None = None, max_pages: int = 500, depth: int = 10
) -> Tree:
    """Fit a decision tree on the built-in labelled blocks plus at most `max_pages` rows of `html` and `main_text`.

    A block from `labelled_pages` is labelled as article if its text occurs in `main_text`. Rows with a null are ignored.
    """
    training_sets = [build_labelled_blocks()]
    if labelled_pages is not None:
        examples = labelled_pages.select("html", "main_text").dropna()
        for html, main_text in (
            examples.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
        ):
            blocks, article_text = extract_text_blocks(html), " ".join(
                ["", *main_text.split(), ""]
            )
            training_sets.append(
                (
                    compute_block_features(blocks),
                    np.array(
                        [f" {block.text} " in article_text for block in blocks], float
                    ),
                )
            )
    features, labels = map(np.concatenate, zip(*training_sets))
    return TreeBuilder(features, min_leaf_rows=4).grow(
        labels, np.ones(len(labels)), depth
    )


def extract_main_text(
    pages: DataFrame, classifier: Tree | None = None, output: str = "text"
) -> DataFrame:
    """Add an `output` column containing the article blocks of each row's full `html`, joined by single spaces.

    An existing column of that name is replaced. Null or empty HTML and pages without an article yield an empty string.
    Malformed markup is parsed on a best-effort basis. Duplicate rows are preserved, and empty input returns no rows.
    """
    extract_udf = chunked_udf(
        partial(_extract_main_text_batch, classifier or fit_block_classifier()),
        "string",
    )
    return pages.withColumn(output, extract_udf(F.col("html").cast("string")))


def _extract_main_text_batch(classifier: Tree, htmls: pa.Array) -> pa.Array:
    pages = [
        extract_text_blocks(html.decode(errors="replace")) for html in as_bytes(htmls)
    ]
    is_article = (
        classifier.predict(
            np.concatenate([compute_block_features(blocks) for blocks in pages])
        )
        >= 0.5
    )
    page_masks = np.split(
        is_article, sizes_to_offsets([len(blocks) for blocks in pages])[1:-1]
    )
    texts = [
        " ".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(pages, page_masks)
    ]
    return pa.array(texts, pa.string())
