import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import row_counts, documents, read_rows
from tillstream.llm import queries
from tillstream.llm.html_outline import Outline
from tillstream.llm.style_tree import extract_main_text
from tillstream.operators import relational
from tillstream.session import settings as spark_settings

PAGE_SCHEMA = "page_id bigint, url string, html string"


def words(seed, count):
    """Generate deterministic random words for the synthetic pages, articles and comments in these tests."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))


def article_blocks(n):
    return [words((n, part), 25 if part else 5) for part in range(3 + n % 4)] + [
        "Thanks for reading."
    ]


def render_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def non_semantic_layout(n):
    """Build a page with no semantic markup, where the legal boilerplate is longer than the article."""
    title, *paragraphs = article_blocks(n)
    comments = "".join(
        f"<div class=k>{words((n, 'comment', k), 8)}</div>" for k in range(n % 3)
    )
    return f"""{"<div class=z>We use biscuits.</div>" * (n % 2)}<div class=a><a href=/>Home</a> {n} readers</div>
        <div class=b><div class=t><h1>{title}</h1></div><div class=u>Posted on {n}.1.2024</div>
        <div class=c><p>{paragraphs[0]}<div class=e>{words(n % 3, 9)}</div><p>{"<p>".join(paragraphs[1:])}</div>
        <div class=f><a href=/{n}>{words((n, "teaser"), 9)}</a></div><div class=g>{comments}</div></div>
        <div class=h>{words("legal", 400)}</div>"""


def table_layout(n):
    return f"<table><tr><td>{words('menu', 30)}<td>{render_html(article_blocks(n))}<tr><td>Copyright {n}</table>"


def generated_layout(n):
    """Build a page where CSS classes make each paragraph its own node and one comment is longer than any paragraph."""
    paragraphs = "".join(
        f"<p class=s{index % 2}>{block}"
        for index, block in enumerate(article_blocks(n))
    )
    return f"<div class='x1ad7 post-{n}'>{paragraphs}</div><div class=x2ad7>{words((n, 'comment'), 40)}</div>"


def semantic_layout(n):
    title, *paragraphs = article_blocks(n)
    return f"""<title>{title}</title><form><div class="page has-sidebar"><header><h1>Site</h1></header><nav>Menu</nav>
        <div id=cookieNotice>Accept?</div><main><article><header><h1>{title}</h1></header>
        <section><p>{paragraphs[0]}</section><div class=ad-slot>Buy</div><section><p>{"<p>".join(paragraphs[1:])}
        </section><form><label>Mail</label></form></article><section id=comments><article>{words(n, 900)}</article>
        </section></main><aside>More</aside><footer>Bye</footer></div></form>"""


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a <b>bo</b>ld\n\t&amp;lt; &eacute;&#x41;&nbsp;z </p>",
            ["a bold &lt; éA z"],
        ),
        (
            "<p><b>one<br><p>two</b> too<ul><li>x<li>y</ul>tail",
            ["one", "two too", "x", "y", "tail"],
        ),
        (
            '<script>a="</p>"</SCRIPT ><style>p{}</style><!-- <p>no -->1 < 2 <a title="a>b">c</a>',
            ["1 < 2 c"],
        ),
        (
            "a<span hidden>no</span><button>no</button><svg><path/><text>no</text></svg>b",
            ["ab"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        ("</div></p><![CDATA[x]]><?php ?>text<script>never closed", ["text"]),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
        pytest.param(
            f"a&#{'9' * 5000};b &#{'0' * 5000}65; &#{'0' * 5000}",
            ["a\ufffdb A \ufffd"],
            id="long references",
        ),
    ],
)
def test_outline_extracts_text_blocks(page, blocks):
    assert [text for _, text in Outline(page).blocks] == blocks


TAG = st.from_regex(
    r"</?(p|div|li|ul|td|tr|table|a|b|h1|h2|br|nav|form)( class=x)?>", fullmatch=True
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG | st.just(" word ")))
def test_outline_preserves_words_in_malformed_html(parts):
    assert " ".join(text for _, text in Outline("".join(parts)).blocks).split() == [
        "word"
    ] * parts.count(" word ")


def test_removes_site_template_using_entropy_only(spark):
    urls = ["http://a.example/{}", "HTTPS://user@A.example:8080/x?{}"]
    pages = [(n, urls[n % 2].format(n), non_semantic_layout(n)) for n in range(24)]
    pages += [(n, f"https://b.example/{n}", table_layout(n)) for n in range(30, 33)]
    # Duplicates of one article account for most of its host's pages.
    pages += [pages[0]] * 60
    result = extract_main_text(documents(spark, pages, PAGE_SCHEMA), trust_markup=False)
    assert row_counts(result, "page_id", "text") == Counter(
        (n, "\n".join(article_blocks(n))) for n, _, _ in pages
    )


def test_handles_single_page_hosts_duplicates_and_edge_cases(spark):
    long_blocks = [words(part, 200) for part in range(500)]
    cases = [
        (1, "http://lone.example/", semantic_layout(1), article_blocks(1)),
        *[(2, "http://copies.example/", semantic_layout(2), article_blocks(2))] * 3,
        (None, None, semantic_layout(3), article_blocks(3)),
        *(
            (n, "http://generated.example/", generated_layout(n), article_blocks(n))
            for n in range(10, 16)
        ),
        (4, "not a url", "plain text", ["plain text"]),
        (5, "http://long.example/", render_html(long_blocks), long_blocks),
        (
            6,
            "http://tie.example/",
            "<div class=x>first</div><div class=y>other</div>",
            ["first"],
        ),
        *(
            (7, "", page, [])
            for page in (
                None,
                "",
                "<html><body> </body></html>",
                "<nav>Only a menu</nav>",
            )
        ),
    ]
    result = extract_main_text(
        documents(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert row_counts(result, "page_id", "url", "text") == Counter(
        (*case[:2], "\n".join(case[3])) for case in cases
    )
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).isEmpty()


def test_skewed_layout_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    pages = spark.range(45_000).selectExpr(
        "'http://hot.example/' || id AS url", "'<p>page ' || id AS html", "id"
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, conf):
        correct_df = (
            extract_main_text(pages)
            .withColumn("task", F.spark_partition_id())
            .filter("text = 'page ' || id")
        )
        partition_sizes = [
            size for _, size in correct_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 45_000 and max(partition_sizes) < 31_000


def test_query_returns_exact_article_text_per_page(spark, typical_data):
    expected = Counter()
    for page_id, url, page in read_rows(
        typical_data, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page_id, url, text, len(text)] += 1
    assert row_counts(queries.page_main_text(spark, typical_data), "*") == expected
