from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from balancete.llm.host_quality import judge_by_host, text_statistics


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
    )


NUMBERS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXTS = st.one_of(st.none(), st.text(alphabet="ab# \n\té\xa0", max_size=120), st.lists(st.sampled_from("abc"), max_size=60).map(" ".join))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=20, max_size=40))
def test_statistics_match_brute_force(documents, texts):
    rows = text_statistics(documents(list(enumerate(texts)))).select("row.doc_id", *NUMBERS).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: expected(text) for i, text in enumerate(texts)}


GOOD = " ".join(f"word{i}" for i in range(30))


def test_hosts_with_enough_failures_fall_as_a_whole(documents):
    rows = [(i, GOOD if i % 10 == 0 else "too short", "junk") for i in range(200)]
    rows += [(1000 + i, "too short" if i % 10 == 0 else GOOD, f"fine{i % 5}") for i in range(500)]
    rows += [(2000, "too short", "tiny"), (2001, GOOD, None), (2002, None, None)]
    found = {r.row.doc_id: r for r in judge_by_host(documents(rows)).collect()}
    assert len(found) == len(rows)
    assert found[0].host_failed and not found[0].kept and not found[0].base_failed
    assert found[1001].kept and not found[1000].kept and not found[1000].host_failed
    assert found[2001].kept and not found[2002].kept


def test_small_hosts_are_drawn_to_the_rate_of_all(documents):
    rows = [(i, "short" if i // 20 % 10 == 0 else GOOD, f"h{i % 20}") for i in range(400)]
    rows += [(1000, "short", "new"), (1001, GOOD, "new"), (1002, "short", "new")]
    assert {r.row.doc_id: r.kept for r in judge_by_host(documents(rows)).collect()}[1001]


def test_empty_table(documents):
    assert judge_by_host(documents([])).count() == 0
