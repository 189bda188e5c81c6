import random

import pytest

from skytrail.llm import main_text, sample_pages

EXTRACTOR = main_text.train()


def test_new_made_up_pages():
    rng, wrong, blocks = random.Random(77), 0, 0
    for _ in range(150):
        page = main_text.parse(sample_pages.make_page(rng))
        kept = main_text.choose(page, EXTRACTOR.trees.log_odds(main_text.measure(page, EXTRACTOR.odds)))
        wrong += sum(kept[k] != page.labels[k] for k, _ in page.blocks)
        blocks += len(page.blocks)
    assert wrong < 0.01 * blocks


def test_text_is_decoded_and_joined(spark):
    body = "".join(f"<p>Sentence number {k} says a little more than the one before it. It  ends &amp;\n here.</p>" for k in range(4))
    html = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>'
        f"<article><h1>A <i>head</i>line</h1>{body}<p><b>Unclosed bold text ends here.<br></article><footer>&copy; Someone. All rights.</footer></body></html>"
    )
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (3, "u", ""), (None, "u", "<p>" * 3000), (5, "u", html[:700])]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = main_text.extract(pages, EXTRACTOR).collect()
    want = "A headline " + "".join(f"Sentence number {k} says a little more than the one before it. It ends & here. " for k in range(4)) + "Unclosed bold text ends here."
    assert got[0].text == want and got[0].n_chars == len(want)
    assert [r.text for r in got][1:5] == ["", "", "", ""]
    assert main_text.extract(pages.limit(0), EXTRACTOR).count() == 0


def test_nothing_is_kept_inside_what_is_not():
    page = main_text.Page(["html", "div", "p"], [-1, 0, 1], [(), (), ()], [True] * 3, [], [0] * 3)
    import numpy as np

    assert main_text.choose(page, np.array([5.0, -4.0, 3.0])) == [True, False, False]
    assert main_text.choose(page, np.array([5.0, -2.0, 3.0])) == [True, True, True]


@pytest.mark.parametrize(
    "piece",
    [
        '<svg class="icon"/>', "<svg><title/><path d='M0'/></svg>", "<svg><svg></svg><text>Hidden</text></svg>", "<button>Hidden", "<button><div>Hidden</div></button>", "<select><option>Hidden", "<span><svg><path></span>",
        "<title-bar></title-bar>", "<button-group><button>Hidden</button></button-group>", "<img alt='it's'>", '<img alt="a > b">', "<iframe src='/x'>", "<template><p>Hidden</p></template>", "<script>'<p>Hidden</p>'</script >",
    ],
)
def test_odd_markup_takes_no_text_with_it(piece):
    said = [f"Sentence number {k} says a little more than the one before it. It ends here." for k in range(6)]
    article = "".join(f"<p>{t}</p>" for t in said[:3]) + piece + "".join(f"<p>{t}</p>" for t in said[3:])
    html = f"<html><body><div>{piece}</div>{piece}<article>{article}</article><footer><button>Up</button> It's ours.</footer></body></html>"
    assert EXTRACTOR.texts([html]) == [" ".join(said)]
