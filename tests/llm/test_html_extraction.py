"""Test per-site template inference and text extraction, with and without semantic markup."""

import re
from collections import Counter, defaultdict

import pytest

from aeromart.llm import html_extraction, html_tokens
from aeromart.llm.html_extraction import infer_templates, extract_main_text
from aeromart.llm.html_template import CandidateClasses, main_text
from aeromart.llm.html_tokens import Page, tokenize
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support.comparison import sort_rows, rows
from tests.support.tables import create_df


def pages_table(spark, records):
    pages_df = create_df(spark, "page_id bigint, url string, html string", records)
    return with_clashing_columns(pages_df.repartition(3))


def article(number):
    """Return a headline and paragraphs. Every fifth article is shorter than its boilerplate."""
    word_counts = [3] if number % 5 == 0 else [60] * (1 + number % 3)
    return [
        f"Story {number}",
        *(
            generate_text(100 * number + n, count)
            for n, count in enumerate(word_counts)
        ),
    ]


def nameless_page(number):
    """Build a page whose class names do not identify the main content."""
    headline, *paragraphs = article(number)
    comments = "".join(
        f"<div class=r><h5>Reader {number}.{n}</h5><p>{generate_text(7000 + 9 * number + n, 40)}</div>"
        for n in range(number % 4)
    )
    return f"""<html><body class="p{number}"><div class=a><h1>The Daily</h1><a href=/>Home</a></div>
        {"<div class=n>We have moved.</div>" * (number % 2)}
        <div class=m><div class=b><h1>{headline}</h1><p>{"<p>".join(paragraphs)}
        <p>Enjoyed this? Tell a friend.</div><div class=c>{comments}</div></div>
        <div class=s>{generate_text(9000 + number, 25)}</div><div class=f>Printed on day {number}</div>"""


def table_page(number):
    headline, *paragraphs = article(number)
    return f"""<table><tr><td>Links<br>{generate_text(8000 + number, 10)}
        <td><h2>{headline}</h2>{"<br>".join(paragraphs)}<br>Back to top
        <td>Weather {number}</table>"""


def bare_page(number):
    """Build a page with plain divs for paragraphs and layout, and sometimes a cookie notice."""
    headline, *paragraphs = article(number)
    return f"""{"<div>We use cookies.</div>" * (number % 3 == 0)}<div><ul><li>Home</ul></div>
        <div><h1>{headline}</h1><div>{"</div><div>".join(paragraphs)}</div></div>
        <div><h3>Elsewhere</h3><p>{generate_text(8000 + number, 20)}</div><div>Day {number}</div>"""


def grid_page(number):
    """Build a page that wraps an ad, the article and the footer in identical markup."""
    cells = [
        generate_text(8000 + number, 15),
        "<p>".join(article(number)),
        f"Issue {number}",
    ]
    return "".join(
        f"<div class=row><div class=col><p>{cell}</div></div>" for cell in cells
    )


def extract_single_page(html):
    return main_text(tokenize(html), (), ())


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_infers_template_per_host(request, session):
    page_builders = {
        "https://daily.example/": nameless_page,
        "HTTP://me@Old.Example:80/?p=": table_page,
        "//bare.example/#": bare_page,
        "grid.example/": grid_page,
    }
    records = [
        (n, f"{url}{n}", build_page(n))
        for url, build_page in page_builders.items()
        for n in range(40)
    ]
    extracted_df = extract_main_text(
        pages_table(request.getfixturevalue(session), records)
    )
    assert rows(extracted_df) == sort_rows(
        (n, url, "\n".join(article(n))) for n, url, _ in records
    )


@pytest.mark.parametrize("page", [nameless_page, table_page, bare_page, grid_page])
def test_non_semantic_pages_require_template(page):
    assert any(extract_single_page(page(n)) != "\n".join(article(n)) for n in range(40))


# Braces mark article content. Each standalone capital letter is a placeholder for distinct text.
ARTICLE_TEMPLATES = [
    "<main><h1>{T}</h1><div class=lead><p>{A}</div><div class=body><p>{L}<p>{M}</div></main>",
    "<main><div class=lead><p>{A}</div><div class=body><p>{L}</div><div class=end>{B}</div></main>",
    "<main><p>{A}</p><table><tr><th>{Name}<th>{Use}<tr><td>{L}<td>{M}</table><p>{B}</main>",
    "<div class=x><p>{A}</p><table><tr><td>{L}<tr><td>{M}</table><p>{B}</div>",
    "<div class=x><h1>{T}</h1><div class=y>{A}</div><div class=z><p>{L}</div><p>{B}</div>",
    '<h1>{T}</h1><article class="post category-cookies"><p>{A}<p>{L}</article>',
    '<article class="post tag-social"><h2>{T}</h2><p>{L}</article>',
    "<article><h1>{T}</h1><p>{L}<section id=related-work><h2>{Related work}</h2><p>{A}</section>"
    "<h2 class=section-header>{B}</h2><p>{M}</article>",
    "<article><h2>{T}</h2><p>{A}</article><div id=comments><h1>U</h1><p>L<p>M</div>",
    "<article><h1>{T}</h1><h2>{Ingredients}</h2><ul><li>{A}<li>{Salt}<li>{B}</ul>"
    "<h2>{Method}</h2><p>{L}</article>",
    "<article><h1>{T}</h1><p>{L}<ul><li><a href=/>{A}</a><li><a href=/>{B}</a>"
    "<li><a href=/>{U}</a></ul></article>",
    "<div class=post><header><h1>{T}</h1><p>{A}</header><div class=text><p>{L}</div></div>",
    "<header><h1>Site</h1></header><main><h2>{T}</h2><ol><li>{L}<li>{Serve warm.}</ol></main>",
    "<article><h1>{T}</h1><section id=cookies><p>{L}</section><section id=comments>M</article>",
    "<main><h2>{One story}</h2><p>{Crawled again and again, with other adverts.}</main>",
    "<div><section id=a><h2>{T}</h2>{A}</section><section id=b><h2>{U}</h2>{L}</section></div>",
    "<div class=x><div class=y>{A}</div><div class=y>{L}</div><div class=z>{M}</div></div>",
    "<h1>{T}</h1><table><tr><th>{Name}<th>{Use}<tr><td>{L}<td>{M}</table><p>{B}</p>",
    "<main><h1>{T}</h1><div><div class=k>{Price}</div><div class=v>{A}</div></div><p>{L}</main>",
    "<div class=notice><h1>{T}</h1><p>{L}</div>",
    "<article><h1>{T}</h1><p>{A}<div class=ad>L</div><p>{B}<form>U</form></article>",
]


def build_article_page(template, number):
    """Render an article template with boilerplate and return the HTML and expected text."""
    word_counts = {"T": 3, "U": 4, "A": 9, "B": 8, "L": 70, "M": 60, "N": 2, "S": 30}
    html = f"<nav><a href=/>N</a></nav><div class=ad>S</div>{template}<footer>Imprint N</footer>"
    html = re.sub(
        r"\b[A-Z]\b",
        lambda m: generate_text(ord(m[0]) + 100 * number, word_counts[m[0]]),
        html,
    )
    return re.sub("[{}]", "", html), "\n".join(re.findall("{(.*?)}", html))


def test_extracts_full_articles_from_small_and_large_hosts(spark):
    cases = [
        (
            n,
            f"//{template_id}.of{page_count}.example/",
            *build_article_page(template, n),
        )
        for template_id, template in enumerate(ARTICLE_TEMPLATES)
        for page_count in (1, 3, 4, 30)
        for n in range(page_count)
    ]
    pages_df = pages_table(spark, [case[:3] for case in cases])
    templates_df = infer_templates(pages_df)
    assert templates_df.where("size(article_slots) > 0").count() == 2 * len(
        ARTICLE_TEMPLATES
    )
    assert rows(extract_main_text(pages_df, templates_df)) == sort_rows(
        (*c[:2], c[3]) for c in cases
    )


def test_template_removes_repeated_menus_and_boxes(spark):
    template = (
        "<article><h1>{T}</h1><ul><li><a href=/>Print</a><li><a href=/>Mail</a></ul><p>{L}"
        "<div class=q><h3>Stay informed</h3><p>Get our letter.</div><p>{M}<p>The end</article>"
    )
    cases = [(n, "//a.example/", *build_article_page(template, n)) for n in range(9)]
    extracted_df = extract_main_text(pages_table(spark, [case[:3] for case in cases]))
    assert rows(extracted_df) == [(*case[:2], case[3]) for case in cases]


def test_sample_extraction_does_not_need_semantic_classes_or_tags(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    pages_df = pages_df.selectExpr("page_id", "'//one.example/' AS url", "html")
    replace_class_expr = "replace(html, '<div class=\"ad\">', '<div class=q>')"
    semantic_tag_regex = "'<(/?)(?:(n)av|(a)rticle|(f)ooter)>'"
    replace_tags_expr = f"regexp_replace({replace_class_expr}, {semantic_tag_regex}, '<$1div class=$2$3$4>')"
    obfuscated_df = pages_df.selectExpr(
        "page_id", "url", f"{replace_tags_expr} AS html"
    )
    assert rows(extract_main_text(obfuscated_df)) == rows(extract_main_text(pages_df))


def test_equivalence_classes_group_frequent_tokens_by_occurrence_vector(
    spark, monkeypatch
):
    html_pages = [nameless_page(n) for n in range(40)]
    captured_classes = []
    pages = list(map(tokenize, html_pages))
    role_counts = [Counter(page.roles) for page in pages]
    roles_by_vector = defaultdict(set)
    for role in set().union(*role_counts):
        roles_by_vector[tuple(counts[role] for counts in role_counts)].add(role)
    tag_roles = {
        role for page in pages for role, code in zip(page.roles, page.codes) if code < 0
    }
    frequent_classes = [
        roles
        for vector, roles in roles_by_vector.items()
        if sum(map(bool, vector)) >= 4
    ]

    validate = html_extraction._valid_templates
    monkeypatch.setattr(
        html_extraction,
        "_valid_templates",
        lambda classes_df, *args: captured_classes.extend(classes_df.first().classes)
        or validate(classes_df, *args),
    )
    infer_templates(
        pages_table(spark, [(1, "//a.example/", html) for html in html_pages])
    )
    actual = sorted(sorted(group.roles) for group in captured_classes)
    assert actual == sorted(
        sorted(roles) for roles in frequent_classes if roles & tag_roles
    )


def test_many_identical_siblings_get_distinct_roles():
    page = tokenize("<div>x</div>" * 1000)
    assert len(set(page.roles)) == len(page.roles)
    assert len({html_tokens.get_role_kind(role) for role in page.roles[1:-1:3]}) == 1


def test_frequent_passages_and_duplicate_articles_are_not_boilerplate(spark):
    def build_page(*blocks):
        return f"<div id=page><article><p>{'<p>'.join(blocks)}</article></div>"

    articles = {
        f"//a.example/{n}": [generate_text(n, 9), *["As agreed."] * (n % 2)]
        for n in range(20)
    }
    articles |= {
        f"//b.example/{n}": ["One story.", "Printed nine times."] for n in range(9)
    }
    pages_df = pages_table(
        spark, [(1, url, build_page(*blocks)) for url, blocks in articles.items()]
    )
    templates_df = infer_templates(pages_df)
    assert rows(templates_df, "host", "host_rows") == [("a.example", 20)]
    expected = sorted((url, "\n".join(blocks)) for url, blocks in articles.items())
    assert rows(extract_main_text(pages_df, templates_df), "url", "text") == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, None, "<p>No address", "No address"),
        *[(3, "http://a.example/", "Just text", "Just text")] * 5,
        (4, "http://a.example/", "<script>alert(1)", ""),
        (5, "http://a.example/", f"<p>{long_text}", long_text),
        (6, "http://a.example/", "<div>" * 20_000 + "Deep", "Deep"),
    ]
    extracted_df = extract_main_text(pages_table(spark, [case[:3] for case in cases]))
    assert rows(extracted_df) == sort_rows((*case[:2], case[3]) for case in cases)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&#33; &#x1F6EB; &lt;p&gt; &amp;lt; &am",
            "a & b! 🛫 <p> &lt; &am",
        ),
        (
            "<p> one\n\t<b>t</b>wo&nbsp; </p><p></p><p>three<br>four",
            "one two\nthree\nfour",
        ),
        ("<P title='a > b'>1 < 2<!-- <p>no --></P></div></p>", "1 < 2"),
        ("<title>T</title><SCRIPT>x = '</p>'</SCRIPT ><style>p {}</style>Text", "Text"),
        ("<p>See <svg><text>icon</text></svg>this<button>Go</button>", "See this"),
        ("<ul><li>one<li>two</ul><p hidden>x<p style='display: none'>y", "one\ntwo"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        (
            "<div><h1>Title</h1><div class=text><p>The story</div></div>",
            "Title\nThe story",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1>Text<form>Join</form></div>",
            "Title\nText",
        ),
    ],
    ids=range(9),
)
def test_converts_markup_to_plain_text(html, text):
    assert extract_single_page(html) == text


@pytest.mark.parametrize(
    "opening", ["<div>Hi <a href=/>Home</div>", "<div>Hi</div><a name=top>"]
)
def test_extracts_article_after_unclosed_anchor(opening):
    html = f"{opening}<div class=m><p>A long story<p>More<p>And more<p>The end</div>"
    assert extract_single_page(html) == "A long story\nMore\nAnd more\nThe end"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("One<span hidden>x<span>y</span><br>z</span> two", "One two"),
        ("One<a class='top-ad' href=/>Buy</a><img class=ad> two", "One two"),
        ("One<ins class=ad>Buy<p>Two", "One\nTwo"),
        ("x = 1 <span class=comment># one</span>", "x = 1 # one"),
        ("One<video src=v>Your browser is too old.</video>", "One"),
        ("One<div class=adSlot>Buy</div><div ID=commentList>Nice</div>", "One"),
        ("One<div class=kAdQx>Two</div>", "One\nTwo"),
        (
            f"One<ul>{'<li><a href=/>Next</a> ' * 3}</ul>Two",
            "One\nNext\nNext\nNext\nTwo",
        ),
        (f"One<ul>{'<li><a href=/>Source</a>' * 2}</ul>", "One\nSource\nSource"),
        ("<p>See <a href=/>this</a>" * 3, "See this\nSee this\nSee this"),
    ],
    ids=range(10),
)
def test_removes_only_boilerplate_inside_article(html, text):
    assert extract_single_page(f"<article><p>{html}</article>") == text


def test_removes_explicitly_marked_boilerplate_without_template():
    html = """<header><h1>Site</h1></header><nav>Menu</nav><div id=cookie-bar>Accept</div><main>
        <article><header><h1>Title</h1></header><section>One</section><div class="x ad">Buy</div>
        <section>Two</section><aside>More</aside><footer>Tags</footer>
        <div id=comments><article>A much longer remark by a reader</article></div></article>"""
    assert extract_single_page(html) == "Title\nOne\nTwo"


@pytest.mark.parametrize(
    ("roles", "offenders"),
    [
        ([1, 2, 7, 8, 7, 8, 3, 4, 5], set()),
        ([1, 4, 2, 3, 5], {4}),
        ([1, 2, 7, 3, 8, 4, 5], {7, 8}),
    ],
    ids=["valid", "out of order", "not nested"],
)
def test_equivalence_classes_must_be_ordered_and_nested(roles, offenders):
    classes = [
        {"roles": [1, 2, 3, 4, 5], "repeats": False},
        {"roles": [7, 8], "repeats": True},
    ]
    assert CandidateClasses(classes).match(Page(roles))[0] == offenders
