"""Token alignment against a comparison of all token pairs by their byte ranges."""

import hashlib
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from funnelscope.llm import alignment
from funnelscope.llm.queries import default_tokenizer

TEXTS = [
    "Hello  world, hello world", "naïve café 日本語 \U0001f600", "line\nline\n\n  tabs\t\tend ", "<|endoftext|> </s> <s> <0x41> A",
    "aaaaaaa bbbbbbbb 1234567 hello", " ", "\x00", "under▁score", "", None, "Hello  world, hello world", "über Straßen " * 30,
]


def shown_bytes():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def by_definition(texts):
    first = tokenizers.Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=alignment.default_piece_model())
    to_byte, documents, counts = shown_bytes(), [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(to_byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            documents.append(([], [], [], []))
            continue
        spans = []
        for ids, parts in ((a, a_bytes), (b, b_bytes)):
            ends = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
            spans.append([(e - len(p), e, i) for e, p, i in zip(ends, parts, ids)])
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if max(s, t) < min(e, f)]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [
            "|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
            for low, high in zip([0, *cuts], cuts)
        ]
        counts.update(links)
        documents.append((a, b, groups, links))
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [
        (i, len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
         sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links))
        for i, (a, b, groups, links) in enumerate(documents)
    ]


def test_links_equal_all_overlapping_pairs(spark, monkeypatch):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    expected = by_definition(TEXTS)
    assert sum(r[1] == 0 for r in expected) == 3
    files = default_tokenizer(), alignment.default_piece_model()
    # With a low limit most pairs are joined, with the usual one here all are sent to the tasks.
    for most in (alignment.FREQUENT, 20):
        monkeypatch.setattr(alignment, "FREQUENT", most)
        assert sorted(map(tuple, alignment.link_quality(docs, *files).collect())) == expected
    assert alignment.link_quality(docs.limit(0), *files).count() == 0


def test_very_long_texts_are_aligned(spark):
    text = "word " * 100_000 + "x" * 100_000 + " " * 30_000 + "end"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = alignment.link_quality(docs, default_tokenizer(), alignment.default_piece_model()).first()
    assert row.n_groups > 100_000 and row.n_links >= max(row.n_a, row.n_b)
