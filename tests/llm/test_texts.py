"""Helpers that judge one text, against plain definitions and exact round trips."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from registrar.llm import byte_bpe, quality, secret_scan, simhash, token_shards
from registrar.llm.main_text import main_text

ODD_TEXTS = ["", " ", "  a  b\n c \x1c d\x85 e", "a" * 3000, "don't we'll 12345 ½", "日本語 🎉🎉 é", "<|endoftext|> x", "İ Σ é"]


def test_byte_bpe_equals_merging_by_rank():
    encoder = byte_bpe.encoder(byte_bpe.rank_file())
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})
    draw = random.Random(1)
    words = ["".join(draw.choice("aabetionsh .\n") for _ in range(draw.randint(1, 20))) for _ in range(500)]
    words += ["".join(draw.choice("aB é ß1½İ'll\t\r\n\n.,_-🎉 日") for _ in range(draw.randint(1, 30))) for _ in range(4000)]
    for text, ids in zip([*ODD_TEXTS, *words], encoder.encode_all([*ODD_TEXTS, *words])):
        assert ids.tolist() == known.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_byte_bpe_renews_only_what_an_edit_changes():
    vocabulary = byte_bpe.encoder(byte_bpe.rank_file()).vocabulary
    table = byte_bpe.PrefixTable(vocabulary, b"international" * 50)
    assert table.replace(30, 33, b"xyzzy") < 300
    assert table.tokens() == byte_bpe.PrefixTable(vocabulary, table.data).tokens()


def test_words_are_encoded_as_in_whole_texts():
    path = token_shards.tokenizer_file()
    whole = Tokenizer.from_file(path)
    draw = random.Random(2)
    texts = [*ODD_TEXTS, "TÜRKİYE CUMHURİYETİ.", "a... b., c.. d,"]
    texts += ["".join(draw.choice("aBe éİß1½'ll\t\n.,  _-🎉日Σ") for _ in range(draw.randint(1, 30))) for _ in range(4000)]
    for text, ids in zip(texts, token_shards.word_encoder(path).encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 131_072, 300_001])
def test_token_shard_answers_like_a_plain_array(size):
    ids = np.random.default_rng(size).integers(0, 500, size).astype(np.uint32)
    shard = token_shards.TokenShard(token_shards.write_shard(ids, np.array([5]), np.array([size])))
    assert (shard.tokens() == ids).all()
    assert shard.count(7) == (ids == 7).sum() and shard.count(60_000) == 0
    for at in {0, size // 2, size - 1} if size else ():
        assert shard.token(at) == ids[at]
        places = np.flatnonzero(ids == ids[at])
        assert shard.find(int(ids[at])) == places[0] and shard.find(int(ids[at]), len(places)) == -1


def test_secrets_need_length_and_checksum():
    body = "xyz" * 10  # made-up credentials throughout
    good = "ghp_" + body + secret_scan.checksum_digits(body)
    text = f"é token=abc {good} ghp_{"z" * 36} Password: \"hunter22x\" AKIA{'Q' * 16} {'0123456789abcdef' * 2}"
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text)]
    assert found == [("github", good), ("assign", 'Password: "hunter22x'), ("access", "AKIA" + "Q" * 16), ("hex", "0123456789abcdef" * 2)]
    assert secret_scan.find_secrets(secret_scan.redact(text)) == []
    assert secret_scan.redact("clean") == "clean" and secret_scan.redact(None) is None


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", "One", "a b c", "A  b\tc d e f", "x " * 50):
        words = re.findall(r"\S+", text.lower())
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == wanted


def test_additive_model_learns_a_pair_and_takes_single_labels():
    x = np.random.default_rng(2).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
    assert quality.fit_additive(x[:5], np.ones(5)).score(x[:2]).min() > 0.5
    assert quality.fit_additive(np.empty((0, 3)), np.empty(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_main_text_is_the_article():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class="ad">Buy</div>
    <article><header><h1>Title</h1><p>By A</p></header><p>One &amp; <b>two<br>three</p><script>var t="</p>";</script><p>End.
    </article><section id="comments"><article class="comment"><p>Nice</p></article></section><footer>&copy;</footer>"""
    assert main_text(page) == "Title\nOne & two three\nEnd."
    plain = "<div class=menu><a>Home</a></div><div><h1>Title</h1>" + "<p>A long paragraph of text.</p>" * 3 + "</div><div id=footer>x</div>"
    assert main_text(plain) == "\n".join(["Title", *["A long paragraph of text."] * 3])
    assert main_text(None) == main_text("") == main_text("<nav>x") == ""
    for sizes in ([5000, 100, 100, 100, 100], [100, 100, 100, 100, 5000], [5000, *[20] * 6], [*[500] * 9, *[20] * 6]):
        uneven = [chr(97 + k) * size for k, size in enumerate(sizes)]
        assert main_text("".join(f"<p>{text}</p>" for text in uneven)) == "\n".join(uneven)
    assert zlib.crc32(main_text("<p>" + "word " * 100_000).encode()) == zlib.crc32(("word " * 100_000).strip().encode())


def test_articles_keep_parts_named_by_their_subject():
    page = (
        '<body><nav>Home</nav><article><h2 id="search-methods">Search methods</h2><p class="ad-hoc">An ad hoc way.</p>'
        '<section id="related-work"><h3 class="search">Related work</h3><p>Others did this.</p></section>'
        '<div class="share">Share this</div><div class="comments"><p>Nice!</p></div></article><footer>End</footer></body>'
    )
    assert main_text(page) == "Search methods\nAn ad hoc way.\nRelated work\nOthers did this."
