import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratecast.llm.packing import completion_plan, pack, token_ids, tokenised_pieces


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_pieces_join_to_the_tokens_of_each_document(documents, texts, encode):
    pieces = defaultdict(dict)
    for r in tokenised_pieces(documents, 1024).collect():
        pieces[r["doc_id"]][r["piece"]] = r
    for i, text in enumerate(texts):
        own = [pieces[3 * i][k] for k in range(len(pieces[3 * i]))]
        ids = encode(text)
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own[:-1])]).tolist()
        assert len(own) == -(-len(ids) // 1024) and all(p["length"] == 1024 for p in own[1:])


@pytest.mark.parametrize("text", ["a" + " " * 1_200_000 + "b", "\n" * 1_200_001, "x\u2003" + "\t " * 600_000 + "\n?"])
def test_very_long_runs_of_blanks(text, encode):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert [*token_ids(text, ranks), 2] == encode(text)


@pytest.mark.parametrize("text", ["end <|endoftext|> next", "<|endoftext|>", "a<|endoftext|><|endoftext|>\n\n b <|endoftext"])
def test_added_tokens_in_a_text(text, encode):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert [*token_ids(text, ranks), 2] == encode(text)


def test_sequences_have_no_gaps_and_hold_every_piece(documents):
    pieces = tokenised_pieces(documents, 256)
    packed = pack(pieces, 256).collect()
    assert (Counter((r["doc_id"], r["piece"], zlib.crc32(r["ids"])) for r in packed)
            == Counter((r["doc_id"], r["piece"], zlib.crc32(r["ids"])) for r in pieces.collect()))
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(r["length"] for r in packed)
    assert len(sequences) <= -(-total // 256) + 2


def test_plan_finds_a_perfect_fit_that_best_fit_misses():
    # Largest-first filling puts 5 with 3 and needs a third sequence for 10; 4+3+3 and 5+5 fill two.
    plan = completion_plan({5: 2, 4: 1, 3: 2}, 10)
    assert sum(n for _, n in plan) == 2


def test_plan_is_complete_when_the_search_ends_early():
    counts = {length: length % 7 + 1 for length in range(1, 101)}
    plan = completion_plan(counts, 100, nodes=3)
    assert Counter(x for lengths, n in plan for x in lengths * n) == counts


def test_plan_is_minimal_on_small_cases():
    rng = np.random.default_rng(3)
    for _ in range(40):
        sizes = sorted(rng.integers(1, 11, size=7).tolist(), reverse=True)

        def fewest(i, rooms, sizes=sizes):
            if i == len(sizes):
                return len(rooms)
            fits = [fewest(i + 1, [*rooms[:k], r - sizes[i], *rooms[k + 1:]]) for k, r in enumerate(rooms) if r >= sizes[i]]
            return min([*fits, fewest(i + 1, [*rooms, 10 - sizes[i]])])

        plan = completion_plan(Counter(sizes), 10)
        assert Counter(x for lengths, n in plan for x in lengths * n) == Counter(sizes)
        assert sum(n for _, n in plan) == fewest(0, [])


def test_no_documents(no_documents):
    assert pack(tokenised_pieces(no_documents)).collect() == []
