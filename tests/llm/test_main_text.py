import re
from html import unescape

import pytest

from echoland.llm.main_text import BoilerplateConfig, extract_main_text
from echoland.llm.queries import main_texts
from echoland.sources.tables import read_table
from tests.llm.corpus import get_executed_plan, prose, table
from tests.support.compare import assert_same_rows, to_tuples

LONG_TEXT = prose(200_000, 0)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain \t text": "plain text",
    "<p>a &amp;lt; b&nbsp;&#233; 1 < 2": "a &lt; b é 1 < 2",
    "<p>two<br>lines<p>un<b>broken</b></i>": "two lines\n\nunbroken",
    "<title>t</title><SCRIPT>x='<p>no'</script ><!-- <p>no --><p title='a>b'>yes<!-- open": "yes",
    "<nav>menu</nav><footer>legal": "",
    "<header>site</header><h1>Title</h1><div>teaser</div><article><p>one<p>two</article>": (
        "Title\n\none\n\ntwo"
    ),
    "<article><header><h1>Title</h1>by me</header>text<span class=ad>buy</span>.<form>mail</form>"
    "<section id='comments'><article>first!</article></section><p hidden>no<p>end": (
        "Title\n\ntext.\n\nend"
    ),
    "<div class='has-sidebar'><p>text<div class='sidebar'>no</div><a href=/>home</a>": "text",
    "<div class=a><p>teaser</div><h1>Title</h1><div class=b><p>the long body</div>"
    "<div class=b><p>more</div><div class=c><div><p>a reply</div><div><p>and one</div></div>": (
        "Title\n\nthe long body\n\nmore"
    ),
    "<main><article><h1>Title</h1>text</article><div>a long, long reply</div>": "Title\n\ntext",
    "<form><p>search<main><h2>Part</h2><p>some text</main></form>": "Part\n\nsome text",
    f"<p>&#{'1' * 5000};": "\ufffd",
    f"{'<div>' * 20_000}{LONG_TEXT}{'</b>' * 20_000}<p>end": f"{LONG_TEXT}\n\nend",
}


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def make_non_semantic_html(*paragraphs: str) -> str:
    blocks = ["Home", "News", prose(15, 1), *paragraphs, prose(12, 2), "Imprint"]
    return f"<html><body><div>{''.join(f'<div>{block}</div>' for block in blocks)}</div></body>"


def test_extracts_main_text_from_single_pages(spark):
    rows = [
        (None, f"http://{n}.test" if n else None, html)
        for n, html in enumerate(SINGLE_PAGE_CASES)
    ]
    expected = [(None, url, SINGLE_PAGE_CASES[html]) for _, url, html in rows]
    assert_same_rows(
        extract_main_text(pages(spark, rows)).drop("repeated_blocks"), expected
    )


@pytest.mark.parametrize(
    "repetition",
    [BoilerplateConfig(), BoilerplateConfig(part_bytes=1, part_pages=7)],
    ids=["whole", "in parts"],
)
def test_removes_non_semantic_boilerplate_by_host_frequency(spark, repetition):
    advert, quotation = prose(20, 3), prose(20, 4)
    contents = [[prose(30, 100 + n), prose(9, 200 + n)] for n in range(60)]
    contents += [[prose(40, 5)]] * 20
    for blocks in contents[:7]:
        blocks.insert(1, quotation)
    # The advert appears on exactly 10% of the pages, and the quotation on one page fewer.
    adverts = dict.fromkeys(range(10, 58, 6), [advert])
    rows = [
        (n, "http://a.test", make_non_semantic_html(*contents[n], *adverts.get(n, [])))
        for n in range(80)
    ]
    rows.append((80, "http://b.test", f"<div>{advert}</div><div>{prose(9, 6)}</div>"))
    expected = enumerate(map("\n\n".join, [*contents, [advert, prose(9, 6)]]))
    result_df = extract_main_text(pages(spark, rows), repetition)
    assert dict(to_tuples(result_df.select("page_id", "text"))) == dict(expected)


@pytest.mark.parametrize(
    "repetition",
    [BoilerplateConfig(), BoilerplateConfig(part_bytes=1, part_pages=15)],
    ids=["whole", "in parts"],
)
def test_removes_section_boilerplate_on_large_host(spark, repetition):
    notice = [prose(20, 3), "Share this"]
    quotation = prose(20, 4)
    contents = [[prose(30, 1000 + n), prose(9, 2000 + n)] for n in range(400)]
    # Each of these blocks appears on under 10% of the pages. Only the notice both reaches
    # 20 pages and appears outside the marked main content.
    for blocks in contents[20:39]:
        blocks.insert(1, quotation)
    for blocks in contents[40:70]:
        blocks.insert(1, "Summary")
    contents[70].insert(1, notice[0])
    htmls = [
        make_non_semantic_html(first, *notice * (n < 20), *rest)
        for n, (first, *rest) in enumerate(contents)
    ]
    htmls[70] = "<p>".join(["<article>", *contents[70]])
    page_ids = [*range(400), 20, 20]
    rows = [(n, "http://a.test", htmls[n]) for n in page_ids]
    result_df = extract_main_text(pages(spark, rows), repetition).select(
        "page_id", "text"
    )
    assert_same_rows(result_df, [(n, "\n\n".join(contents[n])) for n in page_ids])


def test_removes_article_blocks_only_if_on_nearly_all_pages(spark):
    def make_article_blocks(n: int) -> list[str]:
        return [prose(50, 10 + n), *[prose(20, 0)] * (n % 2)]

    htmls = (
        "<p>".join(["<article>", *make_article_blocks(n), prose(10, 1)])
        for n in range(10)
    )
    rows = [(n, "http://a.test", html) for n, html in enumerate(htmls)]
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert_same_rows(
        result_df, [(n, "\n\n".join(make_article_blocks(n))) for n in range(10)]
    )


@pytest.mark.parametrize(
    "blocks", [[prose(30, 0), prose(20, 1)], [prose(3, n) for n in range(9)]]
)
def test_duplicate_rows_keep_their_text(spark, blocks):
    rows = [(1, "http://a.test", "<p>".join(blocks))] * 6
    result_df = extract_main_text(pages(spark, rows)).select("text")
    assert to_tuples(result_df) == [("\n\n".join(blocks),)] * 6


def test_extracts_sample_articles_with_single_parse(spark, sample_tables):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<.*?>", " ", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    result_df = main_texts(spark, sample_tables)
    assert get_executed_plan(result_df).count("parse(") == 1
    sample = to_tuples(read_table(spark, sample_tables, "pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in sample
    ]
    assert_same_rows(result_df.drop("repeated_blocks"), expected)


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
