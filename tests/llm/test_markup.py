import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm.markup.extraction import extract_text, title_and_text
from platewatch.llm.markup.tree import parse_html
from tests.llm.corpus import sorted_rows, table, with_conflicting_columns

VISIBLE_TAGS = "p div b a ul ol li table tbody tr td th caption pre br h1 dl dd dt blockquote select option".split()


def extract_visible_text(source):
    return title_and_text(source.encode())[1]


def format_element_tree(element):
    return "".join(
        (
            child
            if isinstance(child, str)
            else f"{child.tag}({format_element_tree(child)})"
        )
        for child in element.children
    )


@pytest.mark.parametrize(
    ("source", "tree"),
    [
        ("<p>a<p>b<div>c</div>", "p(a)p(b)div(c)"),
        ("<ul><li>1<ul><li>2</ul><li>3</ul>", "ul(li(1ul(li(2)))li(3))"),
        (
            "<table><td>1<td><b>2<tr><td>3</table>4",
            "table(tbody(tr(td(1)td(b(2)))tr(td(3))))4",
        ),
        ("<head><title>1</title><p>2", "head(title(1))p(2)"),
        ("<dl><dt>1<dd>2<dt>3</dl>", "dl(dt(1)dd(2)dt(3))"),
        ("<div><table><td>1</div>2</table>", "div(table(tbody(tr(td(12)))))"),
        ("<h1>1</h2>2</span>", "h1(1)2"),
        ("<span><div>1</span>2</div>", "span(div(12))"),
        ("<b>1<div>2<p>3</b>4</div>5", "b(1)div(b(2)p(b(3)4))5"),
    ],
)
def test_omitted_tags_are_implied(source, tree):
    assert format_element_tree(parse_html(source).root) == tree


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<h1>Title</h1><p>a \n <b>b</b>c<br>d</p><div>e</div><div>f</div>",
            "Title\n\na bc\nd\n\ne\nf",
        ),
        ("a<br><br>b &amp; &#x263A;&nbsp;&nbsp;1 < 2", "a\n\nb & ☺  1 < 2"),
        ("<pre>\n if a:\r\n\n    b</pre>c", " if a:\n\n    b\n\nc"),
        (
            "<ol start=9><li>a<li>b<br>c<ul><li>d</ul><li value=3>e</ol>",
            "9. a\n10. b\n    c\n    - d\n3. e",
        ),
        ("<blockquote><p>a<p>b</blockquote>", "  a\n\n  b"),
        (
            "<table><caption>T<tr><th>Name<th>N<tr><td>漢<td>10</table>",
            "T\nName  N\n漢    10",
        ),
        (
            "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<br>e<td>f<tr><td colspan=2>g<td>h",
            "a  b   c\n   dd  f\n   e\ng      h",
        ),
        (
            "<table>stray<tr><td><table><td>a<td>b</table><td>c</table>",
            "stray\na  b  c",
        ),
        (
            "<script>let a = '</p><p>x'</script><!-- <p>y --><template><p>z</template>a<a title='>'>b",
            "ab",
        ),
        ("<p hidden>x<p>a<span style='DISPLAY: none'>y</span><dialog>z</dialog>", "a"),
        (
            "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b></div>",
            "a",
        ),
        ("<details><summary>a</summary>x</details><details open>b</details>", "a\nb"),
        (
            "<style>.x,#y{display:none} i.x{display:block} @media print{b{display:none}}</style>"
            "<u class='w x'>x</u><u id=y>y</u><b>a</b><i class=x>b</i>",
            "a\nb",
        ),
        (
            "<li style='display:inline'>a <li style='display:inline'>b<svg><path/><title>x</title></svg>",
            "a b",
        ),
        ("a<!-- never closed", "a"),
        (
            "<style>.tab{display:none} .tab.active{display:block}</style><p class=tab>x<p class='tab active'>a",
            "a",
        ),
        (
            "<style>#main .panel{display:block} .panel{display:none}</style>"
            "<p class=panel>x<div id=main><div><p class=panel>a",
            "a",
        ),
        ("<style>p{display:none} @media screen{p{display:block}}</style><p>a", "a"),
        (
            "<style>@media (max-width:40em){b{display:none}} @media only screen and (min-width:700px){i{display:none}}"
            "</style><style media=print>b{display:none}</style><b>a</b><i>x</i>",
            "a",
        ),
        (
            "<style>body .nav .ad,[type^=ad]{display:none}</style><b type=ads>x</b><i class=ad>a</i>"
            "<p class=nav><i class=ad>y",
            "a",
        ),
        (
            "<style>p{display:none} p:nth-child(2){display:block} b:has(u),b:hover{display:none}</style><p><b>a",
            "a",
        ),
        (
            "<div style=display:table-cell>aa</div> <div style=display:table-cell>bb</div>cc",
            "aa  bb\ncc",
        ),
        (
            "<style>p{display:table-row} i{display:table-cell}</style><p><i>a</i><i>b</i><p><i>cc</i><i>d",
            "a   b\ncc  d",
        ),
        ("<span><div hidden>x</span>y</div>a", "a"),
        ("<a hidden><div>x</a>a</div>b", "a\nb"),
    ],
)
def test_extracted_text_matches_rendered_layout(source, text):
    assert extract_visible_text(source) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=40,
    )
)
def test_malformed_html_never_drops_or_duplicates_visible_words(tags):
    text = extract_visible_text(
        "".join(f"{opening}{tag}> w{i}w " for i, (opening, tag) in enumerate(tags))
    )
    assert [text.count(f"w{i}w") for i in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize(
    "piece", ["<div>x", "<ul><li>x", "<table><td>x", "<b>x</i>", "<td colspan=999>x"]
)
def test_deep_nesting_preserves_all_text(piece):
    assert (
        extract_visible_text("<table>" + piece * 10_000 + "&#" + "1" * 9_000).count("x")
        == 10_000
    )


def test_table_columns_stay_aligned_with_long_and_many_cells():
    rng = random.Random(1)
    fillers = ["", " word" * 3, " word" * 40, "-" * 150]
    rows = (
        "".join(f"<td>c{column}c{rng.choice(fillers)}" for column in range(30))
        for _ in range(8)
    )
    source = "<table><tr>" + "<tr>".join(rows)
    text = extract_visible_text(source)
    cell_offsets = [
        (match[0], match.start())
        for line in text.split("\n")
        for match in re.finditer("c[0-9]+c", line)
    ]
    assert len(cell_offsets) == 8 * 30 and len(set(cell_offsets)) == 30
    assert sorted(text.split()) == sorted(re.sub("<.*?>", " ", source).split())


def test_list_markers_and_table_rows_are_preserved_at_any_depth():
    lines = extract_visible_text(
        "<ol><li>x" * 100 + "<li>y<table><tr><td>a<td>b<tr><td>c<td>d"
    ).split("\n")
    assert [line.strip() for line in lines if line] == ["1. x"] * 100 + [
        "2. y",
        "a  b",
        "c  d",
    ]


def random_page(rng):
    """Return (nodes, markup). Each node is (tag, classes, parent, preceding siblings) and has its index as text."""
    nodes = []

    def build_children(parent, depth):
        siblings, markup = [], ""
        for _ in range(rng.randint(1, 3) if depth < 4 else 0):
            tag = rng.choice(["div", "span"])
            classes = rng.sample("abc", rng.randint(0, 2))
            index = len(nodes)
            nodes.append((tag, classes, parent, siblings))
            siblings = [*siblings, nodes[-1]]
            markup += f"<{tag} class='{' '.join(classes)}'> {index} {build_children(nodes[-1], depth + 1)}</{tag}>"
        return markup

    return nodes, build_children(None, 0)


def node_and_ancestors(node):
    return [node, *node_and_ancestors(node[2])] if node else []


def matches_selector(selector, node):
    """Match a CSS selector from right to left, backtracking over ancestors and preceding siblings."""
    tag, classes, parent, siblings = node
    simple_selectors = {
        tag,
        *(f".{name}" if name in classes else f":not(.{name})" for name in "abc"),
    }
    if not simple_selectors.issuperset(selector[-1]):
        return False
    nodes_by_combinator = {
        " ": node_and_ancestors(parent),
        ">": node_and_ancestors(parent)[:1],
        "~": siblings,
        "+": siblings[-1:],
    }
    return len(selector) == 1 or any(
        matches_selector(selector[:-2], other)
        for other in nodes_by_combinator[selector[-2]]
    )


@pytest.mark.parametrize("seed", range(40))
def test_visible_words_match_reference_css_cascade_on_random_pages(seed):
    rng = random.Random(seed)
    compounds = [
        ["div"],
        ["span"],
        [".a"],
        [".b"],
        [".a", ".c"],
        ["span", ".c"],
        ["div", ":not(.b)"],
    ]
    rules = [
        (
            [
                rng.choice(" >~+" if position % 2 else compounds)
                for position in range(rng.choice([1, 3, 3, 5]))
            ],
            rng.choice(["none", "block", "inline"]),
            rng.choice(["", "", "", "!important"]),
        )
        for _ in range(12)
    ]

    def resolve_display(node):
        def specificity(selector):
            simple_selectors = [part for compound in selector[::2] for part in compound]
            return sum(not part.isalpha() for part in simple_selectors), sum(
                part.isalpha() for part in simple_selectors
            )

        matching_rules = enumerate(
            rule for rule in rules if matches_selector(rule[0], node)
        )
        return max(
            (
                (important, specificity(selector), n, display)
                for n, (selector, display, important) in matching_rules
            ),
            default=[None],
        )[-1]

    nodes, markup = random_page(rng)
    stylesheet = "".join(
        f"{''.join(map(''.join, selector))}{{display:{display}{important}}}"
        for selector, display, important in rules
    )
    visible = [
        str(index)
        for index, node in enumerate(nodes)
        if "none" not in map(resolve_display, node_and_ancestors(node))
    ]
    assert (
        extract_visible_text(f"<style>{stylesheet}</style>{markup}").split() == visible
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    def run_extraction(rows):
        return sorted_rows(
            extract_text(
                with_conflicting_columns(
                    table(spark, rows, page_id=pa.int64(), html=pa.string())
                )
            ),
            "*",
        )

    page = (1, "<title> A &lt;\n b</title>c")
    expected = [(1, "A < b", "c"), (1, "A < b", "c"), (2, None, ""), (None, None, "")]
    assert run_extraction([page, page, (2, ""), (None, None)]) == expected
    assert run_extraction([]) == []
