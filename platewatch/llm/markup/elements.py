"""Element categories, implied end tags and default layout from the HTML standard."""

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
LISTS = frozenset({"ul", "ol", "menu"})
# Elements without content.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is parsed as text up to their end tag, even if it looks like markup.
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
# Elements from other namespaces, which allow self-closing tags.
FOREIGN = frozenset({"svg", "math"})
HEAD_CONTENT = frozenset(
    "base link meta noframes noscript script style template title".split()
)
UNRENDERED = HEAD_CONTENT | frozenset(
    "audio canvas datalist defs desc head iframe noembed rp video".split()
)
PREFORMATTED = frozenset({"pre", "listing", "textarea", "xmp"})

# Block elements surrounded by blank lines, followed by the set of all block elements.
SPACED_BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCKS = SPACED_BLOCKS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary".split()
)
# Elements that start a new line: the blocks, plus others that may appear inside a paragraph.
OWN_LINE = BLOCKS | TABLE_PARTS | {"option", "optgroup", "textarea"}

# Formatting elements, whose end tags apply even inside a block that was opened after them.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Scope boundaries: an explicit or implied end tag cannot close elements outside these.
SCOPE = CELLS | {"table", "caption", "template", "object", "button"}
INLINE_SCOPE = SCOPE | BLOCKS
TABLE_SCOPE = frozenset({"table", "template"})

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_ENDS = {
    "li": ({"li"}, SCOPE | LISTS),
    "dt": ({"dt", "dd"}, SCOPE | {"dl"}),
    "dd": ({"dt", "dd"}, SCOPE | {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "rt": ({"rt", "rp"}, {"ruby"}),
    "rp": ({"rt", "rp"}, {"ruby"}),
    "a": ({"a"}, INLINE_SCOPE),
}
# Maps a table part to its allowed parents. Any other elements open inside the nearest such parent are closed.
TABLE_PARENTS = {
    **dict.fromkeys(TABLE_PARTS, TABLE_SCOPE),
    "tr": TABLE_SCOPE | ROW_GROUPS,
    **dict.fromkeys(CELLS, TABLE_SCOPE | ROW_GROUPS | {"tr"}),
}
