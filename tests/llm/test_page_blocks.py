"""Only what a page really hides is left out."""

import pytest

from shelfline.llm.page_blocks import leaf_blocks


@pytest.mark.parametrize("opening", [
    '<div style="overflow:hidden">', '<div class="hidden-print">', "<div class=hidden-xs>", '<div style="backface-visibility: hidden">',
    '<div aria-hidden="false">', '<svg width="1"/><div>', "<svg><svg/></svg><div>"])
def test_shown_text_is_kept(opening):
    assert [b.text for b in leaf_blocks(f"{opening}<p>Article.</p></div><p>After.</p>")] == ["Article.", "After."]


@pytest.mark.parametrize("attributes", [
    "hidden", 'class="a" hidden=""', 'style="color:red; display: none"', "style='visibility:hidden'", "style=display:none"])
def test_hidden_text_is_left_out(attributes):
    assert [b.text for b in leaf_blocks(f"<div {attributes}><div>x</div>Not seen.</div><p>After.</p>")] == ["After."]


@pytest.mark.parametrize("page", [
    "<p>Article.</p><p hidden>x<p>After.</p>",
    "<p>Article.<ul><li hidden>x<li>After.</ul>",
    "<ul><li>Article.<li hidden><b>x</ul><p>After.",
    "<p>Article.<p><span hidden>x<p>After.",
    "<p>Article.</p><span hidden><div>x</div></span><p>After.",
    "<table><tr><td>Article.<td hidden>x<tr><td>After.</table>",
    "<p>Article.</p><select><option>x<option>y<p>After.</p>",
    "<form>Article.<select><option>x</form>After.",
    "<p>Article.</p><svg><path d='x'><text>x<p>After.</p>",
    "<p data-x=it's>Article.</p><p data-y='>' title=\"it's > that\">After.</p>",
    "<p data-x=it's>Article.</p><p class=a'hidden>After.</p>",
    "<p title=it\">Article.</p><p>After.",
])
def test_text_after_unclosed_tags_and_odd_attributes_is_kept(page):
    assert [b.text for b in leaf_blocks(page)] == ["Article.", "After."]


def test_hidden_words_within_a_line():
    assert [b.text for b in leaf_blocks("<p>one <span hidden>two <b>three</b></span> four</p>")] == ["one four"]
