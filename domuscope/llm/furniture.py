"""Removes HTML boilerplate, detected from element names, text labels and link lists."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from domuscope.llm.markup import HEADING_TAGS, Element, Line, parse_html

_LONGEST_ADVERT = 400
_LONGEST_FORM = 1_000
_SHORTEST_ARTICLE = 120
_MIN_LINKS = 3

# Full-line labels that introduce an ad, or a section after the article such as comments or related posts.
_ADVERT_LABEL = re.compile(
    r"\W*(?:advertisements?|sponsored(?: content| links?)?|anzeige|publicité|publicidad)\W*",
    re.IGNORECASE,
)
_APPENDIX_LABEL = re.compile(
    r"(?:(?:\d+ |readers?'? |user )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?"
    r"|\d+ (?:comment|reply|replies|responses?)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|share this):?",
    re.IGNORECASE,
)
_SOURCES_LABEL = re.compile(
    r"(?:r[eé]f[eé]rences|referencias|sources|quellen|fuentes|(?:foot)?notes|bibliogra(?:phy|phie|fía)|literatur"
    r"|works cited|cited works|citations|further reading):?",
    re.IGNORECASE,
)


def is_references_heading(line: Line) -> bool:
    """Return whether the line is the heading of a references section, which counts as article content."""
    return bool(_SOURCES_LABEL.fullmatch(line.text))


def extract_visible_lines(source: str) -> list[Line]:
    """Return the page's lines in document order, excluding scripts, styles and boilerplate."""
    elements, lines = parse_html(source)
    prose_sizes: Counter[Element] = Counter()
    for line in lines:
        prose_sizes[line.block] += (
            0 if line.block.tag in HEADING_TAGS else line.prose_size
        )
    subtree_sizes = _sum_over_subtrees(elements, prose_sizes)
    boilerplate = {element for element in elements if element.suspect}
    boilerplate.update(
        _find_link_lists(elements, lines, subtree_sizes),
        _find_labelled_boilerplate(lines, subtree_sizes),
    )

    zone_by_element = {elements[0]: elements[0]}
    for element in elements[1:]:
        zone_by_element[element] = (
            element if element in boilerplate else zone_by_element[element.parent]
        )
    article_zone = _find_article_zone(zone_by_element, prose_sizes)
    return list(
        _drop_labelled_sections(
            [line for line in lines if zone_by_element[line.block].holds(article_zone)]
        )
    )


def _sum_over_subtrees(
    elements: list[Element], counts: Counter[Element]
) -> Counter[Element]:
    totals = counts.copy()
    for element in reversed(elements[1:]):
        totals[element.parent] += totals.get(element, 0)
    return totals


def _is_generic_container(container: Element) -> bool:
    return not container.landmark and container.tag not in ("html", "body")


def _find_link_lists(
    elements: list[Element], lines: list[Line], subtree_sizes: Counter[Element]
) -> set[Element]:
    """Return the containers that have only a subheading and link lines, excluding references sections."""
    link_counts = _sum_over_subtrees(
        elements, Counter(line.block for line in lines if not line.prose_size)
    )
    candidates = {line.block.box for line in lines if line.block.tag in HEADING_TAGS}
    candidates -= {
        line.block.box
        for line in lines
        if line.block.tag == "h1" or is_references_heading(line)
    }
    return {
        box
        for box in candidates
        if _is_generic_container(box)
        and not subtree_sizes[box]
        and link_counts[box] >= _MIN_LINKS
    }


def _find_labelled_boilerplate(
    lines: list[Line], subtree_sizes: Counter[Element]
) -> Iterator[Element]:
    """Yield the containers whose first line labels them as comments, teasers or a short ad."""
    for prev_line, line in zip([None, *lines], lines):
        container = line.block.box
        if _is_generic_container(container) and not (
            prev_line and container.holds(prev_line.block)
        ):
            is_advert = subtree_sizes[
                container
            ] <= _LONGEST_ADVERT and _ADVERT_LABEL.fullmatch(line.text)
            if is_advert or _APPENDIX_LABEL.fullmatch(line.text):
                yield container


def _find_article_zone(
    zone_by_element: dict[Element, Element], prose_sizes: Counter[Element]
) -> Element:
    """Return the zone containing the article: the root, or a false positive such as "content-sidebar-wrap".

    A zone is the root or a suspected boilerplate element, excluding any suspected elements nested in it. To count as
    the article's wrapper, a zone needs a landmark and more prose than the root zone. An ``h1``, ``main`` or very long
    form is enough if the root zone has no article of its own, or if the zone has over half of the page's prose.
    Weaker landmarks apply only when the root zone is nearly empty.
    """
    root = next(iter(zone_by_element))
    zone_sizes = Counter()
    landmarks = defaultdict(set)
    for element, zone in zone_by_element.items():
        zone_sizes[zone] += prose_sizes.get(element, 0)
        if element.landmark and not element.hidden:
            landmarks[zone].add(element.landmark)
    root_has_article = bool(landmarks[root] & {"h1", "article"})
    larger_zones = [
        zone
        for zone in zone_sizes
        if zone_sizes[zone] > zone_sizes[root] and zone.tag != "header"
    ]
    for zone in sorted(larger_zones, key=zone_sizes.get, reverse=True):
        if landmarks[zone] & {"h1", "main"} or (
            zone.tag == "form" and zone_sizes[zone] > _LONGEST_FORM
        ):
            return (
                zone
                if not root_has_article or 2 * zone_sizes[zone] > zone_sizes.total()
                else root
            )
    if root_has_article or zone_sizes[root] >= _SHORTEST_ARTICLE:
        return root
    return next((zone for zone in larger_zones if landmarks[zone]), root)


def _drop_labelled_sections(lines: list[Line]) -> Iterator[Line]:
    """Filter out ad labels and the sections under headings such as "3 comments"."""
    skipped_heading = None
    for line in lines:
        block = line.block
        if skipped_heading and not _ends_section(skipped_heading, block):
            continue
        skipped_heading = (
            block
            if block.tag in HEADING_TAGS[1:] and _APPENDIX_LABEL.fullmatch(line.text)
            else None
        )
        if not skipped_heading and (
            block.tag in HEADING_TAGS or not _ADVERT_LABEL.fullmatch(line.text)
        ):
            yield line


def _ends_section(heading: Element, block: Element) -> bool:
    is_same_or_higher_heading = (
        block.tag in HEADING_TAGS
        and block.tag <= heading.tag
        and block.box is heading.box
    )
    return (
        is_same_or_higher_heading or block.tag == "h1" or not heading.box.holds(block)
    )
