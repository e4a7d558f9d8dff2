"""Extract markup, text and position features from DOM nodes for the content model.

Positions are relative to three heuristically detected reference nodes: the *headline*, the *story* (the
smallest element containing the headline and enough prose), and the *body* (the story's most text-heavy
paragraph container). These only serve as features; the model learns how much weight to give each.
"""

import re
from bisect import bisect
from collections import Counter

from feescope.llm.dom import HEADINGS, TEXT, Node, Page
from feescope.llm.hints import CONTENT

# Phrases that indicate a short text block is boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights|anzeige|comentarios|comments?|commentaires|cookies?|kommentare|"
    r"newsletter|posted|publicidad|publicité|read more|related|replies|reply|responses|share|sign in|"
    r"sign up|sponsored|subscribe|werbung)\b",
    re.IGNORECASE,
)
_MENU_SEPARATOR = re.compile(r" [|·•»›>/-] ")
_NOT, _PERHAPS, _SURELY = range(3)
_HEADING_WEIGHTS = {"h1": 2, "h2": 1}
_SHORT, _TELLTALE_SIZE, _STORY_SIZE = 40, 200, 400


def node_features(page: Page) -> list[tuple[str, ...]]:
    """Return a fixed-length tuple of categorical features for each node."""
    layout = _Layout(page)
    return [layout.observe(index) for index in range(len(page.nodes))]


class _Layout:
    def __init__(self, page: Page):
        nodes = self.nodes = page.nodes
        self.title = page.title
        self.size = self._totals([node.size for node in nodes])
        self.link_size = self._totals([node.link_size for node in nodes])
        self.n_blocks = self._totals([node.tag == TEXT for node in nodes])
        self.n_nodes = self._totals([1] * len(nodes))
        self.n_children = Counter(node.parent for node in nodes)
        self.n_alike = Counter((node.parent, node.tag, node.names) for node in nodes)
        self.hints = [node.hint for node in nodes]
        self.in_content = self._inherited([hint == CONTENT for hint in self.hints])

        flagged = [hint not in ("", CONTENT) for hint in self.hints]
        self.headline_score, self.headline = self._find_headline(
            self._inherited(flagged)
        )
        self.in_furniture = self._inherited(self._furniture(flagged))
        # A unit is the outermost element wrapping a single text block, such as a div with one paragraph.
        self.unit = list(range(len(nodes)))
        for index, node in enumerate(nodes):
            if node.parent > 0 and self.n_blocks[node.parent] == 1:
                self.unit[index] = self.unit[node.parent]
        self.in_card = self._inherited(self._cards())
        self.prose, self.story, self.body = self._find_story_and_body()
        signatures = [(node.parent, node.tag, node.names) for node in nodes]
        self.in_twin_of_body = self._inherited(
            [sig == signatures[self.body] and sig[2] != "" for sig in signatures]
        )
        self.article = self.body
        while self.article and nodes[self.article].tag != "article":
            self.article = nodes[self.article].parent

    def observe(self, index: int) -> tuple[str, ...]:
        node = self.nodes[index]
        size = self.size[index]
        unit = self.nodes[self.unit[index]]
        kind = (
            "text"
            if node.tag == TEXT
            else "unit" if self.n_blocks[index] == 1 else "group"
        )
        story_relation = self._relation(index, self.story)
        body_relation = self._relation(index, self.body)
        boilerplate_level = self.in_furniture[index]
        zone = (
            f"furniture {boilerplate_level}"
            if boilerplate_level
            else f"{story_relation} {body_relation}"
        )
        coarse_zone = (
            zone
            if boilerplate_level
            else "body" if self._holds(self.body, index) else "rest"
        )
        context = f"{kind} {coarse_zone}"
        link_density_bin = -(-4 * self.link_size[index] // max(size, 1))
        element = self.nodes[node.parent] if node.tag == TEXT else node
        n_similar = self.n_alike[unit.parent, unit.tag, unit.names]
        is_typical = 2 * n_similar >= self.n_children[unit.parent] or self._holds(
            self.unit[index], self.headline
        )
        is_sentence = node.text.endswith((".", "!", "?", "。", '"', "”"))
        has_boilerplate_phrase = 0 < node.size < _TELLTALE_SIZE and bool(
            _BOILERPLATE_PATTERN.search(node.text)
        )
        is_link_row = link_density_bin > 2 and bool(_MENU_SEPARATOR.search(node.text))
        return (
            f"tag {context} {element.tag}",
            f"hint {self.hints[index]} {boilerplate_level}",
            f"zone {kind} {zone}",
            f"size {context} {min(size.bit_length(), 10) // 2}",
            f"links {context} {link_density_bin} {element.tag == 'p'} {is_link_row}",
            f"headline {kind} {boilerplate_level} {self._relation(index, self.headline)} {self.headline_score}",
            f"sentence {context} {is_sentence} {size < _SHORT}",
            f"telltale {context} {has_boilerplate_phrase} {self._matches_title(node)}",
            f"card {context} {self.in_card[index]}",
            f"unit {context} {unit.tag in ('div', 'section')} {bool(unit.names)} {link_density_bin > 1} {is_typical}",
            f"article {context} {self.article and self._relation(index, self.article)}",
            f"content {context} {self.in_content[self.body]} {self.in_content[index]}",
            f"prose {context} {4 * self.prose[index] // max(self.prose[0], 1)} {self.in_twin_of_body[index]}",
        )

    def _totals(self, values: list[int]) -> list[int]:
        for index in range(len(values) - 1, 0, -1):
            values[self.nodes[index].parent] += values[index]
        return values

    def _inherited(self, values: list[int]) -> list[int]:
        """Return, for each node, the maximum of its own value and its ancestors' values."""
        values = list(values)
        for index in range(1, len(values)):
            values[index] = max(values[index], values[self.nodes[index].parent])
        return values

    def _holds(self, outer: int, inner: int) -> bool:
        return outer <= inner < outer + self.n_nodes[outer]

    def _relation(self, index: int, reference: int) -> str:
        if self._holds(index, reference):
            return "around"
        if self._holds(reference, index):
            return (
                "child"
                if self.nodes[self.unit[index]].parent == reference
                else "inside"
            )
        return "before" if index < reference else "after"

    def _matches_title(self, node: Node) -> bool:
        has_similar_length = (
            0 < len(self.title) / 2 <= len(node.text) <= 2 * len(self.title)
        )
        return has_similar_length and node.text[:_SHORT] in self.title

    def _find_headline(self, in_flagged: list[int]) -> tuple[int, int]:
        """Return the (score, node index) of the best headline candidate, falling back to the root."""
        best = (0, 0)
        for index, node in enumerate(self.nodes):
            tag = self.nodes[node.parent].tag
            in_title = self._matches_title(node)
            if node.tag == TEXT and (tag in HEADINGS or in_title):
                score = (
                    3 * in_title
                    + _HEADING_WEIGHTS.get(tag, -1)
                    + self.in_content[index]
                    + (node.size > 20)
                )
                is_logo = in_flagged[index] and not self.in_content[index]
                best = max(best, (score - 2 * is_logo - (node.link_size > 0), -index))
        return (best[0] // 2, -best[1]) if best[0] > 1 else (0, 0)

    def _furniture(self, flagged: list[bool]) -> list[int]:
        """Return a boilerplate confidence level for each element.

        Some elements ``flagged`` by a markup hint are false positives, such as a form or a
        "sidebar-layout" element that wraps the article.
        """
        in_comment = self._inherited([hint == "comment" for hint in self.hints])
        prose = self._totals(
            [(n.size - n.link_size) * (not c) for n, c in zip(self.nodes, in_comment)]
        )
        n_content = self._totals([hint == CONTENT for hint in self.hints])
        in_flagged = self._inherited(flagged)
        unflagged_prose = self._totals(
            [(n.size - n.link_size) * (not f) for n, f in zip(self.nodes, in_flagged)]
        )

        def has_sibling_prose(index: int) -> bool:
            parent = self.nodes[index].parent
            return not self.headline and parent > 0 and prose[parent] > prose[index]

        def classify(index: int) -> int:
            if self.headline and self._holds(index, self.headline):
                return _NOT
            if self.hints[index] == "header" and (
                self.in_content[index] or has_sibling_prose(index)
            ):
                return _PERHAPS
            if self.nodes[index].tag not in ("div", "form") or self.hints[
                index
            ] not in ("sidebar", "form"):
                return (
                    _PERHAPS
                    if n_content[index] and 2 * prose[index] > prose[0]
                    else _SURELY
                )
            is_page_wrapper = n_content[index] or 2 * self.n_nodes[index] > len(
                self.nodes
            )
            if (
                is_page_wrapper
                and 2 * prose[index] > prose[0]
                and not self.in_content[self.headline]
            ):
                return _NOT
            return (
                _PERHAPS
                if is_page_wrapper or not (self.headline or unflagged_prose[0])
                else _SURELY
            )

        return [
            classify(index) if is_flagged else _NOT
            for index, is_flagged in enumerate(flagged)
        ]

    def _cards(self) -> list[bool]:
        """Return a mask of elements that look like comment or teaser cards.

        Cards are articles alongside or nested in the headline's article, and groups of similar siblings
        that all start, or all end, with a line resembling a byline.
        """
        articles = {
            index for index, node in enumerate(self.nodes) if node.tag == "article"
        }
        cards = (
            articles
            if any(self._holds(index, self.headline) for index in articles)
            else set()
        )
        siblings = {}
        for index, node in enumerate(self.nodes):
            if self.n_blocks[index] > 1 and node.tag in ("div", "li", "article"):
                siblings.setdefault(
                    (node.parent, node.tag, node.names.partition(" ")[0]), []
                ).append(index)
        blocks = [index for index, node in enumerate(self.nodes) if node.tag == TEXT]

        def are_bylines(block_indices: list[int]) -> bool:
            lines = [self.nodes[blocks[block_index]] for block_index in block_indices]
            parent_tags = {self.nodes[line.parent].tag for line in lines}
            if len(parent_tags) > 1 or parent_tags & {
                "h1",
                "h2",
                "h3",
                "li",
                "td",
                "th",
                "dt",
            }:
                return False
            return all(
                line.size < _SHORT and not line.text.endswith(".") for line in lines
            )

        for group in (group for group in siblings.values() if len(group) > 1):
            first_blocks = [bisect(blocks, index) for index in group]
            last_blocks = [
                first + self.n_blocks[index] - 1
                for first, index in zip(first_blocks, group)
            ]
            if are_bylines(first_blocks) or are_bylines(last_blocks):
                cards.update(group)
        return [
            index in cards and not self._holds(index, self.headline)
            for index in range(len(self.nodes))
        ]

    def _find_story_and_body(self) -> tuple[list[int], int, int]:
        """Return the prose size of each node's subtree and the indices of the story and body nodes."""
        prose = [0] * len(self.nodes)
        body_scores = [0] * len(self.nodes)
        for index, node in enumerate(self.nodes):
            if (
                node.tag == TEXT
                and not self.in_furniture[index]
                and index != self.headline
            ):
                prose[index] = (node.size - node.link_size) // (
                    20 if self.in_card[index] else 1
                )
                container = self.nodes[self.unit[index]].parent
                body_scores[container] += 2 * prose[index]
                body_scores[max(self.nodes[container].parent, 0)] += prose[index] * (
                    container > 0
                )
        prose, story = self._totals(prose), self.headline
        min_story_size = max(1, min(_STORY_SIZE, prose[0] / 2))
        while story and prose[story] < (
            1 if self.hints[story] == CONTENT else min_story_size
        ):
            story = self.nodes[story].parent
        return (
            prose,
            story,
            max(range(story, story + self.n_nodes[story]), key=body_scores.__getitem__),
        )
