"""Main texts of made-up sites, with and without telling markup."""

import pytest

from coppice.llm.html_blocks import FURNITURE, parse_blocks
from coppice.llm.html_extraction import extract_main_text
from coppice.llm.large_hosts import LargeHosts
from coppice.sources.tables import create_literal_table
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SAMPLE_SENTENCE = "Great oaks from little acorns grow, as they say."


def article(no: int) -> list[str]:
    """A headline and paragraphs. Every fourth article quotes the same proverb."""
    blocks = [
        " ".join(generate_words(10 * no + part, length))
        for part, length in enumerate([6, 40, 3, 25])
    ]
    return blocks + [SAMPLE_SENTENCE] * (no % 4 == 0)


def render_html(blocks: list[str]) -> str:
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def make_non_semantic_page(no: int) -> str:
    """Nothing but repetition shows what is boilerplate here, and the advert changes from page to page."""
    return (
        "<div class=a>Home News Sport Weather About us</div>"
        f"<div class=b>Buy the {['saw', 'axe', 'rope'][no % 3]} that all foresters trust</div>"
        f"{render_html(article(no))}<p>All rights reserved by the owners of this site.</p>"
    )


def make_semantic_page(no: int) -> str:
    return (
        f"<header><h1>Site</h1></header><nav><a href=/>Start {no}</a></nav><main><article>{render_html(article(no))}"
        "<div class=z>Did you like this story? Tell all your friends.</div>"
        f"<section id=comments><p>{' '.join(generate_words(-no - 1, 200))}</p></section></article></main><footer>{no}</footer>"
    )


def make_nested_page(no: int) -> str:
    """Meaningless class names. Teasers and readers' remarks are unique, and the remarks outweigh the article."""
    headline, *paragraphs, last_item = article(no)
    tag = ("h1", "h2")[no % 2]
    remarks = [" ".join(generate_words(-9 * no - part, 25)) for part in range(6)]
    return (
        f"<div class=k1><a href=/>Start</a> | <a href=/{no}>Page {no}</a></div><table><tr><td><div class=k2>"
        f"<{tag}>{headline}</{tag}><p>{paragraphs[0]}<div class=k3>Advertisement</div><p>{'<p>'.join(paragraphs[1:])}"
        f"<ul><li>{last_item}</ul><div class=k4><h3>What our readers say</h3>"
        + "".join(
            f"<div><p>{remark}</p><a href=#>Reply</a></div>" for remark in remarks
        )
        + f"</div></div><td><p>{' '.join(generate_words(9000 + no, 12))}</table>"
    )


def extract_main_blocks(page: str) -> list[str]:
    return [block.text for block in parse_blocks(page) if block.mark != FURNITURE]


@pytest.mark.parametrize(
    "group_bytes", [2**22, 300_000], ids=["whole hosts", "hosts in groups"]
)
def test_templates_go_and_articles_stay_whole(spark, group_bytes):
    rows = [
        (no, f"https://plain.example.com/{no}", make_non_semantic_page(no))
        for no in range(120)
    ]
    rows += [
        (no, f"HTTP://Rich.example.com/{no}?a", make_semantic_page(no))
        for no in range(120, 240)
    ]
    found = extract_main_text(
        create_literal_table(spark, rows, PAGE_SCHEMA).repartition(3),
        group_bytes=group_bytes,
    ).collect()
    assert {row.page_id: row.text for row in found} == {
        no: "\n\n".join(article(no)) for no in range(240)
    }
    assert all(
        row.repeated_chars > 0 and (row.marked_chars > 0) == (row.page_id >= 120)
        for row in found
    )


def test_division_of_a_host_changes_nothing(spark):
    def page(no: int) -> str:
        """Each advert is on two pages only, and each offer differs from the others in its last word."""
        advert = " ".join(generate_words(-1 - no // 2, 8))
        offer = " ".join(generate_words(-999 - no % 40, 12))
        return f"<div class=b>{advert}</div><div class=c>{offer} {no}</div>{render_html(article(no))}"

    pages = [("shop", page(no)) for no in range(300)]
    pages += [
        ("shop", f"{page(7)}<footer>Served to visitor number {no}</footer>")
        for no in range(40)
    ]
    pages += [
        ("wiki", f"<article>{render_html([*article(1), f'Revision {no}'])}</article>")
        for no in range(20)
    ]
    pages += [("rich", make_semantic_page(no)) for no in range(20)] + [
        ("void", None)
    ] * 20
    rows = [
        (no, f"https://{host}.example.com/{no}", html)
        for no, (host, html) in enumerate(pages)
    ]
    table = create_literal_table(spark, rows + rows[:3], PAGE_SCHEMA).repartition(3)
    whole, divided = (
        collect_sorted_rows(extract_main_text(table, group_bytes=size))
        for size in (2**30, 50_000)
    )
    assert divided == whole
    assert {row[0]: row[2] for row in whole if row[0] < 300} == {
        no: "\n\n".join(article(no)) for no in range(300)
    }


def test_unique_run_around_the_paragraphs_is_kept_and_other_unique_text_is_not(spark):
    numbers = [no for no in range(30) if no % 4]
    rows = [
        (no, f"https://nested.example.com/{no}", make_nested_page(no)) for no in numbers
    ]
    found = collect_sorted_rows(
        extract_main_text(create_literal_table(spark, rows, PAGE_SCHEMA)),
        "page_id",
        "text",
    )
    assert found == [(no, "\n\n".join(article(no))) for no in numbers]


def test_copies_and_versions_of_an_article_keep_their_text(spark):
    versions = [[*article(1), f"Revision {no}"] for no in range(6)]
    rows = [
        (no, "//example.org/a", f"<article>{render_html(blocks)}</article>")
        for no, blocks in enumerate(versions)
    ]
    rows += [(6, "https://copy.example.org/a", render_html(article(2)))] * 5
    assert collect_sorted_rows(
        extract_main_text(create_literal_table(spark, rows, PAGE_SCHEMA)),
        "page_id",
        "text",
    ) == [
        *enumerate(map("\n\n".join, versions)),
        *[(6, "\n\n".join(article(2)))] * 5,
    ]


def test_odd_pages(spark):
    long = [" ".join(generate_words(no, 50)) for no in range(3000)]
    remarks = "".join(
        f"<div><p>{' '.join(generate_words(no, 30))}</p></div>"
        for no in range(500, 504)
    )
    rows = [
        (None, None, None),
        (1, None, render_html(article(4))),
        (2, "no host here", render_html(article(8))),
        (3, "https://a.example.com/", ""),
        (4, "https://a.example.com/b", "<nav>only a menu</nav>"),
        (5, "https://long.example.com/", render_html(long)),
        (
            6,
            "https://only.example.com/",
            f"<div><a href=/>Up</a></div><div>{render_html(article(1))}</div>{remarks}",
        ),
        (7, "https://text.example.com/", "1 < 2, and no markup"),
        *[(8, "https://void.example.com/", None)] * 2,
    ]
    pages = with_conflicting_columns(
        create_literal_table(spark, rows, PAGE_SCHEMA),
        "text",
        "host",
        "group",
        "blocks",
    )
    expected = [
        [],
        article(4),
        article(8),
        [],
        [],
        long,
        article(1),
        ["1 < 2, and no markup"],
        [],
        [],
    ]
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "url", "text") == [
        (page_id, url, "\n\n".join(blocks))
        for (page_id, url, _), blocks in zip(rows, expected)
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a&amp;b &lt;p&gt;&nbsp;&#233;&#x4e2d; &copy</p>", ["a&b <p> é中 ©"]),
        (
            "<P>un<b>closed<br>line<p>next\n\t one<br><br>last",
            ["unclosed line", "next one", "last"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x</p>',
            ["x"],
        ),
        (
            "<ul><li>a<li class=ad>b<li>c</ul><table><tr><td>d<td>e</table>",
            ["a", "c", "d", "e"],
        ),
        (
            "<p>a <button>Go</button><span hidden>h</span><svg><text>s</text></svg>b</p></div></b>",
            ["a b"],
        ),
        (
            "<div class='has-sidebar'><p>a</p><div id=cookieNotice>b</div><form><p>c</p></form></div>",
            ["a"],
        ),
        (
            "<form><div class=sidebar-layout><main><p>a</p></main><p>b</p></div></form>",
            ["a"],
        ),
        (
            "<article><header><h1>a</h1>by b</header><p>long text</p><article>d</article></article>",
            ["a", "long text"],
        ),
        ("<p>cut off <a href='", ["cut off"]),
        ("<div>" * 5000 + "deep &#" + "9" * 5000, ["deep �"]),
    ],
    ids=range(10),
)
def test_markup_is_read_leniently(page, blocks):
    assert extract_main_blocks(page) == blocks


def test_host_just_too_large_for_one_group_reports_no_substring_of_a_single_page(
    spark, monkeypatch
):
    def counting(hosts, groups, function, *columns):
        found = on_groups(hosts, groups, function, *columns)
        if function.__name__ == "nominate":
            reported.append(found.count())
        return found

    reported, on_groups = [], LargeHosts._map
    monkeypatch.setattr(LargeHosts, "_map", counting)
    rows = [
        (no, f"https://plain.example.com/{no}", make_non_semantic_page(no))
        for no in range(330)
    ]
    found = extract_main_text(
        create_literal_table(spark, rows, PAGE_SCHEMA), group_bytes=2**21
    )
    assert collect_sorted_rows(found, "page_id", "text") == [
        (no, "\n\n".join(article(no))) for no in range(330)
    ]
    assert 0 < sum(reported) < len(rows)
