"""Main content extraction from web pages using text-to-tag ratios.

The method follows Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010).
"""

from collections import Counter
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tillhouse.llm.corpus import coalesce_text
from tillhouse.llm.page_lines import (
    GROUPING_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Box,
    Line,
    page_lines,
)
from tillhouse.llm.tasks import Rows, map_rows

# Maximum number of lines from a title to its article, or from a byline to its comment.
_MAX_TITLE_DISTANCE = 3
_MAX_AUTHOR_CHARS = 50
# Weight multipliers that boost dense text after a title and penalize it after a byline.
_TITLE_FACTORS = {"h1": 3, "h2": 2}
_BYLINE_FACTOR = 0.05


def extract_pages(
    pages: DataFrame,
    sigma: float = 1.0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return `page_id, url, text, n_chars` for every row, where `text` comes from `extract_main_text`.

    Requires no shuffle and never truncates a page. Null or empty pages, and pages without an article,
    produce empty text. Ids and URLs are passed through, including nulls and duplicates.
    """

    def extract_partition(rows: Rows) -> Rows:
        for page_id, url, html in rows:
            text = extract_main_text(html.decode(errors="replace"), sigma)
            yield page_id, url, text, len(text)

    input_df = pages.select(
        pages[id_col].cast("long").alias("page_id"),
        make_valid_utf8(pages[url_col].cast("string")).alias("url"),
        coalesce_text(pages[html_col]).cast("binary").alias("html"),
    )
    return map_rows(
        input_df,
        extract_partition,
        "page_id long, url string, text string, n_chars long",
    )


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's article text, with HTML entities decoded and whitespace collapsed to single spaces.

    Each line's ratio is its number of non-link characters per tag, or 0 for boilerplate such as menus
    and footers. The ratios are smoothed with a Gaussian kernel of `sigma` lines and split into low- and
    high-density clusters. The highest-scoring dense region is then aligned to its containing element,
    which retains the article's short lines and excludes adjacent content. Lines with a likely byline
    are down-weighted, so a long comment thread does not outscore a short article.
    """
    lines = page_lines(html)
    ratios = np.array(
        [_count_content_chars(line) / max(line.tags, 1) for line in lines]
    )
    if not ratios.any():
        return ""
    smoothed = np.log1p(gaussian_smooth(ratios, sigma))
    is_dense = (smoothed >= cluster_threshold(smoothed)) & (ratios > 0)
    return " ".join(
        line.text for line in _select_article_lines(lines, is_dense.tolist())
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(sigma, 1e-9)) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at zero.

    Fixing that centroid avoids splitting a page that contains only article text.
    """
    threshold, prev_size = 0.0, 0
    while prev_size != len(upper_cluster := values[values > threshold]):
        threshold = upper_cluster.mean() / 2
        prev_size = len(upper_cluster)
    return threshold


def _count_content_chars(line: Line) -> int:
    box = line.box
    is_page_header = box.header and not (box.article and box.tag in HEADING_TAGS)
    return 0 if box.is_furniture or is_page_header else len(line.text) - line.link_chars


def _select_article_lines(lines: list[Line], is_dense: list[bool]) -> list[Line]:
    region_by_box = {box: _find_container(box) for box in {line.box for line in lines}}
    weights, title_factors = Counter(), Counter()
    for index, line in enumerate(lines):
        region, n_chars = region_by_box[line.box], _count_content_chars(line)
        if n_chars and _has_byline(lines, index):
            weights[region] += n_chars * is_dense[index] * _BYLINE_FACTOR
        elif n_chars:
            weights[region] += n_chars * is_dense[index]
            title_factors[region] = max(
                title_factors[region], _title_factor(lines, index)
            )
    best_box, wrapper = max(
        weights,
        key=lambda region: _score_container(
            region[0], weights[region], title_factors[region]
        ),
    )
    if best_box.article:
        return [
            line
            for line in lines[best_box.article.first : best_box.article.end]
            if _is_article_line(line, best_box.article)
        ]

    # An article may continue in sibling sections, or in sibling elements with the same CSS classes.
    is_repeatable = best_box.tag == "section" or best_box.classes
    sibling_key = best_box.parent, best_box.tag, best_box.classes
    article_boxes = {best_box} | {
        box
        for box, _ in +weights
        if is_repeatable and (box.parent, box.tag, box.classes) == sibling_key
    }
    container = (
        best_box.parent
        if len(article_boxes) > 1 or best_box.tag == "section"
        else best_box
    )
    article_regions = {
        (box, wrapper_key) for box in article_boxes for wrapper_key in (None, wrapper)
    } | {(container, None)}
    article_indices = [
        index
        for index in range(container.first, container.end)
        if region_by_box[lines[index].box] in article_regions
        and _is_article_line(lines[index], container)
    ]
    if not article_indices:
        return []
    body = [
        line
        for line in lines[article_indices[0] : article_indices[-1] + 1]
        if _is_article_line(line, container)
    ]
    return _find_title(lines[: article_indices[0]], body, container) + body


def _score_container(
    container: Box, weight: float, title_factor: int
) -> tuple[bool, float]:
    """Return a sort key that ranks a marked-up article containing the main heading highest.

    Article or main markup alone gets the same boost as an `h1` title.
    """
    factor = (
        _TITLE_FACTORS["h1"]
        if container.article or container.in_main
        else max(title_factor, 1)
    )
    return bool(container.article and container.article.has_landmark), weight * factor


def _title_factor(lines: list[Line], index: int) -> int:
    """Return the weight multiplier of the highest-level heading at or shortly before `index`."""
    nearby_lines = lines[max(index + 1 - _MAX_TITLE_DISTANCE, 0) : index + 1]
    return max(
        _TITLE_FACTORS.get(line.box.tag, 1)
        for line in nearby_lines
        if not line.box.is_furniture
    )


def _has_byline(lines: list[Line], index: int) -> bool:
    """Return whether a line or its enclosing element starts with a likely author name, as user comments do."""
    box = lines[index].box
    while box.parent and box.first == index:
        box = box.parent
    leading_lines = (
        lines[box.first : index] if index - box.first <= _MAX_TITLE_DISTANCE else []
    )
    is_name = [
        len(line.text) <= _MAX_AUTHOR_CHARS and line.box.tag not in HEADING_TAGS
        for line in leading_lines
    ]
    return 0 < lines[index].lead_chars <= _MAX_AUTHOR_CHARS or (
        bool(is_name) and all(is_name)
    )


def _find_container(box: Box) -> tuple[Box, tuple[str, str] | None]:
    """Return the nearest multi-line container of `box`, and the `(tag, classes)` of its wrapper there, if any."""
    wrapper = None
    while box.parent and box.tag not in ("article", "main", "body"):
        if box.tag not in PROSE_TAGS and box.tag not in GROUPING_TAGS:
            if box.end - box.first > 1:
                break
            wrapper = None if _is_grid_cell(box) else (box.tag, box.classes)
        box = box.parent
    return box, wrapper


def _is_grid_cell(box: Box) -> bool:
    """Return whether `box` is a cell in a table with multiple rows and columns."""
    if box.tag not in ("td", "th") or box.parent.tag != "tr":
        return False
    row, table = box.parent, box.parent.parent
    return 1 < row.end - row.first < table.end - table.first


def _is_article_line(line: Line, container: Box) -> bool:
    """Return whether a line inside the article's container is part of the article."""
    box = line.box
    if box.is_furniture:
        return False
    if box.header:
        return box.tag in HEADING_TAGS and container.tag not in ("page", "html", "body")
    if box.tag in HEADING_TAGS:
        return True
    return line.link_chars < len(line.text) * (0.9 if box.tag == "p" else 0.6)


def _find_title(
    preceding_lines: list[Line], body: list[Line], container: Box
) -> list[Line]:
    """If the body has no `h1`, return one that closely precedes it with no menu in between.

    Falls back to an `h2` directly before the body that is a child or sibling of the container.
    """
    if any(line.box.tag == "h1" for line in body):
        return []
    nearby_lines = [line for line in preceding_lines if not line.box.is_furniture][
        -_MAX_TITLE_DISTANCE:
    ]
    fallback = [
        line
        for line in nearby_lines[-1:]
        if line.box.tag == "h2" and line.box.parent in (container, container.parent)
    ]
    titles = [
        line
        for line in takewhile(_is_not_menu, reversed(nearby_lines))
        if line.box.tag == "h1"
    ] + fallback
    return [
        line
        for line in titles
        if _is_article_line(
            line, line.box.header.parent if line.box.header else container
        )
    ][:1]


def _is_not_menu(line: Line) -> bool:
    return (
        line.box.tag in HEADING_TAGS
        or line.tags < 10
        or line.link_chars < len(line.text) / 2
    )
