"""Wrappers inferred from the pages of a host."""

import random

from adsentry.llm import html_extraction
from adsentry.llm.html_extraction import Part, Wrapper, align, in_common_order


def _longest_common(left, right):
    """Length of the longest common subsequence by the full table."""
    row = [0] * (len(right) + 1)
    for a in left:
        row = [0] + [max(row[j + 1], row[j] + 1 if a == b else 0) for j, b in enumerate(right)]
        for j in range(len(right)):
            row[j + 1] = max(row[j], row[j + 1])
    return row[-1]


def test_common_order_is_as_long_as_it_can_be():
    draw = random.Random(5)
    for _ in range(300):
        left, right = (draw.sample(range(1, 15), draw.randrange(12)) for _ in range(2))
        found = in_common_order([*left, 0], [0, *right])
        assert [[*left, 0][i] for i, _ in found] == [[0, *right][j] for _, j in found]
        assert found == sorted(found) and len(found) == _longest_common(left, right)


def test_mismatches_become_optional_parts_and_slots():
    # Constants 1, 2 and 3 at places 10, 20 and 30; the texts in between stand at place 40.
    a = Wrapper(2, [Part(10, 1, 2), Part(40, 0, 5), Part(30, 3, 2)])
    b = Wrapper(1, [Part(10, 1, 1), Part(20, 2, 1), Part(40, 0, 1), Part(30, 3, 1)])
    assert align(a, b) == Wrapper(3, [Part(10, 1, 3), Part(40, 0, 6), Part(20, 2, 1), Part(30, 3, 3)])
    moved = align(a, Wrapper(1, [Part(30, 3, 1), Part(10, 1, 1)]))
    assert sorted(part.n for part in moved.parts if part.text) == [2, 3]


def test_template_of_a_busy_host(spark):
    """An unmarked menu and a notice on most pages go; paragraphs that a few pages share stay."""
    # Made-up pages, each with a different number of paragraphs. Every page comes twice.
    def article(i):
        shared = ["Two pages quote this."] if i in (7, 8) else ["A fifth of the pages say so."] if i % 5 == 0 else []
        return [f"Story {i}", *shared, *(f"Part {k} of {i}" for k in range(i % 4))]

    def page(i):
        notice = "<p>Sale ends soon</p>" if i % 10 < 7 else ""
        return "<div>Home Shop</div>" + notice + "".join(f"<p>{text}</p>" for text in article(i)) + "<div>Write to us</div>"

    rows = [(i, "http://busy.example/", page(i % 400)) for i in range(800)] + [(900, "http://busy.example/", None), (901, "http://busy.example/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6)
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(pages).collect()}
    assert got == {i: "\n".join(article(i % 400)) for i in range(800)} | {900: "", 901: ""}


def test_a_wrapper_stays_small(spark):
    """Texts of single pages do not pile up in the wrapper of a busy host."""
    rows = [("<div>Menu</div>" + "".join(f"<p>{i} {k}</p>" for k in range(20)),) for i in range(500)]  # made up
    pages = spark.createDataFrame(rows, "html string").selectExpr("1L AS host", "html")
    (wrapper,) = html_extraction.host_wrappers(pages).collect()
    assert wrapper["pages"] == 500 and len(wrapper["texts"]) == 2
    assert wrapper["counts"] == [500, 10_000] and wrapper["texts"][1] == 0
