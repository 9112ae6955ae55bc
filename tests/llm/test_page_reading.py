"""Which text of a page becomes blocks, on markup made up for the test."""

from __future__ import annotations

import time

import pytest

from ledgerlens.llm.main_text import blocks


@pytest.mark.parametrize(("page", "texts"), [
    ('<p>A.</p><script>w.document.write("<body>secret</body>")</script><p>B.</p>', ["A.", "B."]),
    ("<style>p::after { content: '<body>' }</style ><p>A.</p>", ["A."]),
    ("<p>A.</p><script>never ends <p>B.</p>", ["A."]),
    ("<p title=don't>Story here.</p><p>It's more.</p><p>End.</p>", ["Story here.", "It's more.", "End."]),
    ("""<p title="a > b" id = 'x>y'>A.</p><p title='"'>B.</p>""", ["A.", "B."]),
])
def test_only_shown_text_is_read(page, texts):
    assert [b.text for b in blocks(page)] == texts


def test_a_tag_that_never_ends_takes_no_time():
    start = time.perf_counter()
    blocks("<p " + 'a="b" ' * 20_000)
    assert time.perf_counter() - start < 5
