"""Token alignment against a plain walk over both token lists, encoded by the libraries.
All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crawlframe.llm.token_alignment import _byte_letters, align_tokens, group_ends

PARTS = [
    "a", "th", "ing", " ", " ", "  ", "\n", "'s", "'re", "!", "é", "12", "<|endoftext|>", "<s>", "漢字", "\xa0", "　", "-" * 9, "\x00", "\t",
    "\r\n", " ", "🙂", "\x1f", "\x85", "<0x41>", "ﬁ", "Über", "​",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts: dict[int, str], files: list[str]) -> dict[int, tuple]:
    one, two = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens, letters = True, _byte_letters()
    spell = lambda k: bytes([int(two.id_to_piece(k)[3:5], 16)]) if two.is_byte(k) else two.id_to_piece(k).replace("▁", " ").encode()
    links, groups, sizes = {}, {}, {}
    for doc, text in texts.items():
        sides = [one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)] if text else [[], []]
        spelt = [[bytes(letters[c] for c in one.id_to_token(k)) for k in sides[0]], [spell(k) for k in sides[1]]]
        if any(b"".join(x) != (" " + text).encode() for x in spelt):
            sides, spelt = [[], []], [[], []]
        ends = [np.cumsum([0, *map(len, x)]).tolist() for x in spelt]
        ranges = [list(zip(e[:-1], e[1:], ids, strict=True)) for e, ids in zip(ends, sides, strict=True)]
        links[doc] = [(a, b) for i, j, a in ranges[0] for k, m, b in ranges[1] if k < j and i < m]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        pick = lambda side, i, j: ",".join(str(x) for a, b, x in ranges[side] if i <= a and b <= j)
        groups[doc] = [f"{pick(0, i, j)}|{pick(1, i, j)}" for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        sizes[doc] = tuple(map(len, sides))
    counts, most = Counter(x for found in links.values() for x in found), defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        doc: (*sizes[doc], len(groups[doc]), len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found), ";".join(groups[doc]))
        for doc, found in links.items()
    }


@pytest.mark.parametrize("sent_pairs", [1 << 20, 0])
def test_groups_and_counts(spark, files, sent_pairs):
    rng = random.Random(6)
    texts = {k: "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for k in range(700)}
    texts |= {800: None, 801: "", 802: " ", 803: "literal ▁ mark", 804: "word " * 300, 805: "-" * 700, 806: texts[0]}
    frame = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()] + [(None, "x", "x", 1)], "doc_id long, text string, groups string, id int")
    found = {row[0]: tuple(row[1:]) for row in align_tokens(frame.repartition(3), *files, sent_pairs=sent_pairs).collect()}
    assert found == plain_alignment({k: t or "" for k, t in texts.items()}, files)
    assert found[803] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_rows_and_none(spark, files):
    frame = spark.createDataFrame([(1, "one two")] * 3, "doc_id long, text string")
    assert [row.count_sum for row in align_tokens(frame, *files).collect()] == [6] * 3
    assert align_tokens(frame.limit(0), *files).count() == 0


def test_pointers_reach_the_end_of_long_groups():
    # Tokens that overlap by one byte in turn form one group.
    a, b = np.append(np.arange(2, 20_001, 2), 20_001), np.arange(1, 20_002, 2)
    assert set(group_ends(a, b).tolist()) == {len(a) + len(b) - 1}
