"""Token alignment against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from shoplens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["Plain words, then numbers 12345 and a 'quote'.", None, "", " ", "  two  spaces\n\nand\tlines\r\n", "<|endoftext|> </s> <s> <unk> <0x41>",
         "Ünïcödé ça où 漢字かな 🙂🙃 ▁under", "\x00\x01 control", "é and é", "a" * 3000, "Plain words again: Plain words.",
         "1 " * 5000, "ﬁnancial   space", "tail ", " " * 300_000 + "x", "word" * 30_000] + [f"words number {k} of many " * (k % 7) for k in range(40)]


def _tokens(text, a_vocabulary, b_vocabulary):
    """Ids and byte strings on both sides, or nothing where the bytes don't come back."""
    if not text:
        return [], []
    a = a_vocabulary.encode(" " + text, add_special_tokens=False).ids
    b = b_vocabulary.encode(text)
    back = ByteLevel().decode([a_vocabulary.id_to_token(x) for x in a])
    pieces = [b_vocabulary.id_to_piece(x) for x in b]
    spelled = [bytes([int(p[3:5], 16)]) if b_vocabulary.is_byte(x) else p.replace("▁", " ").encode()
               for x, p in zip(b, pieces)]
    if back != " " + text or b"".join(spelled) != (" " + text).encode():
        return [], []
    return a, list(zip(b, spelled))


def _plain(texts):
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    size = {x: len(bytes_) for x, bytes_ in enumerate(alignment.load_vocabularies(*(open(p, "rb").read() for p in PATHS)).first_bytes)}
    rows, links = [], []
    for text in texts:
        a, b = _tokens(text, first, second)
        a_ends, b_ends, at = {}, {}, 0
        for k, x in enumerate(a):
            at += size[x]
            a_ends[at] = k
        at = 0
        for k, (_, spelled) in enumerate(b):
            at += len(spelled)
            b_ends[at] = k
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append((a[i:a_ends[end] + 1], [x for x, _ in b[j:b_ends[end] + 1]]))
            i, j = a_ends[end] + 1, b_ends[end] + 1
        rows.append((len(a), len(b), groups))
        links.append([(x[-1], y[-1]) for x, y in groups])
    count = Counter(link for found in links for link in found)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    out = []
    for k, ((n_a, n_b, groups), found) in enumerate(zip(rows, links)):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((k, n_a, n_b, len(groups), len(found), sum(count[x] == most[x[1]] for x in found),
                    sum(count[x] for x in found), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out


def test_matches_a_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr(
        "*", "1 AS a_ids", "2 AS link", "3 AS count").repartition(3)
    want = _plain(TEXTS)
    got = alignment.count_links(alignment.align_tokens(docs, *PATHS)).collect()
    assert sorted(tuple(r) for r in got) == want
    assert sum(n > 0 for _, n, *_ in want) > 40
    none = alignment.align_tokens(docs.limit(0), *PATHS)
    assert alignment.count_links(none).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_galloping_finds_all_common_values(seed):
    rng = np.random.default_rng(seed)
    a, b = (np.append(np.unique(rng.integers(0, 4000, n)), 4000) for n in (3000, [5, 300, 3000, 9000, 1][seed]))
    at_a, at_b = alignment.common_ends(a, b)
    assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
