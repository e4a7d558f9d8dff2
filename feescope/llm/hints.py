"""Infer an HTML element's role on the page from its tag and attributes."""

import re
from collections.abc import Mapping

CONTENT = "content"

# Tag names and attribute keywords in English, German, French and Spanish, grouped by typical role.
# Groups are in priority order: the first match is used.
_HINT_WORDS = {
    "comment": """comentario comment commentaire discussion disqus feedback kommentar kommentare replies reply
        respond response review thread""",
    "advert": """ad adbox adsbygoogle adsense adslot adv advert anuncio anzeige banner promo promotion
        publicidad publicite sponsor werbung""",
    "notice": """alert alertdialog announcement aviso consent cookie dialog disclaimer gdpr hinweis modal
        notice notification overlay paywall popup""",
    "form": "form login newsletter search signup subscribe subscription suche",
    "menu": """breadcrumb crumb menu menubar nav navbar navi navigation pager pagination skip toc toolbar
        topbar""",
    "sidebar": """aside complementary lateral popular rail recommended related seitenleiste side sidebar
        teaser trending widget""",
    "footer": "address bottom colophon contentinfo copyright foot footer fuss impressum legal pied",
    "detail": "author bio byline dateline meta share sharedaddy sharing social tags",
    "header": "brand cabecera entete head header kopf logo masthead",
    CONTENT: """article articulo artikel body contenido content contenu entry inhalt main post prose story
        text""",
}
_HINT_BY_WORD = {
    w + s: hint
    for hint, words in _HINT_WORDS.items()
    for w in words.split()
    for s in ("", "s")
}

# These stems also match inside compound words such as "usercomments".
_STEM = re.compile(
    r"advert|comment(?!ar[iy]|at)|cookie|footer|newsletter|sidebar|sponsor|(?:menu|nav)\b"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Modifier classes like "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER = re.compile(r"(?<![^\s_-])(?:category|has|no|tag|with|without)[_-]\S+")
_NAMING_ATTRIBUTES = (
    "class",
    "id",
    "role",
    "itemprop",
    "aria-label",
    "data-component",
    "data-role",
)


def infer_hint(tag: str, attributes: Mapping[str, str]) -> str:
    """Return the role suggested by the tag and attributes, or an empty string if none matches."""
    if not attributes:
        return _HINT_BY_WORD.get(tag, "")
    names = _MODIFIER.sub(
        "", " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    words = (tag, *_WORD.findall(names), *_STEM.findall(names.lower()))
    matched_hints = {_HINT_BY_WORD.get(word.lower()) for word in words}
    if any(name == "data-ad" or name.startswith("data-ad-") for name in attributes):
        matched_hints.add("advert")
    if attributes.get("aria-hidden") == "true":
        matched_hints.add("notice")
    return next((hint for hint in _HINT_WORDS if hint in matched_hints), "")
