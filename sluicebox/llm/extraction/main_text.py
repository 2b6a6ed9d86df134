"""Extract main text by classifying each page block as content or boilerplate, without a shuffle."""

from collections.abc import Iterable, Sequence
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.crf import Example, CRFModel, train_crf
from sluicebox.llm.extraction.blocks import Page
from sluicebox.llm.extraction.examples import generate_labelled_pages
from sluicebox.llm.extraction.features import build_block_segments
from sluicebox.llm.frames import map_texts, text_or_empty

MAIN_TEXT = 1
MAX_PAGES = 800
PENALTY = 0.5
ITERATIONS = 70


def extract_main_text(
    pages: DataFrame,
    model: CRFModel | None = None,
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract each page's article as ``text``, without menus, ads, comments or other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and each block becomes
    one line. Null or empty pages, and pages without an article, produce an empty string.
    """
    model = model or default_model()

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [main_text(html, model) for html in html_batch.to_pylist()], pa.string()
            )
        ]

    return map_texts(pages, extract_batch, "text string", html_column, keep)


def fit_model(
    labelled_pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    max_pages: int = MAX_PAGES,
) -> CRFModel:
    """Train a model on at most ``max_pages`` labelled pages, sampled by a hash of their HTML."""
    training_df = labelled_pages.select(
        text_or_empty(html_column).alias("html"),
        text_or_empty(text_column).alias("text"),
    )
    return _train_model(
        training_df.orderBy(F.xxhash64("html")).limit(max_pages).collect()
    )


@cache
def default_model() -> CRFModel:
    """Return the default model, trained once per process on the built-in synthetic pages."""
    return _train_model(generate_labelled_pages(MAX_PAGES))


def main_text(html: str, model: CRFModel) -> str:
    """Return the page blocks that the model's best path labels as main text, one per line."""
    page = Page(html)
    path = model.best_path(build_block_segments(page))
    return "\n".join(
        page.blocks[start].text for start, _, label in path if label == MAIN_TEXT
    )


def _train_model(labelled_pages: Iterable[tuple[str, str]]) -> CRFModel:
    return train_crf(
        (_build_training_example(html, text) for html, text in labelled_pages),
        2,
        PENALTY,
        ITERATIONS,
    )


def _build_training_example(html: str, text: str) -> Example:
    """Build a training example by labelling the blocks that align with lines of the main text."""
    page = Page(html)
    block_texts = [block.text for block in page.blocks]
    alignment = SequenceMatcher(None, block_texts, text.split("\n"), autojunk=False)
    labels = {
        (position, position + 1): MAIN_TEXT
        for start, _, length in alignment.get_matching_blocks()
        for position in range(start, start + length)
    }
    return Example(list(build_block_segments(page)), labels)
