"""Encoding, personal data, quality rules and classifiers against plain versions and held-out labels."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm import bpe, labelled as samples, personal_data, quality_classifier, quality_rules, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ODD_TEXTS = [None, "", " \n ", "Don't WE'LL 'sabc ''s !!'s 12٣ ½", "ΣΑΣ İstanbul ﬁ é", "a<|endoftext|>b <|ENDOFTEXT|>", "x" * 700 + "!" * 300,
             "\x1c\x85　 x\x00y\x0b", "한글 日本語 العربية हिन्दी 👩‍👩‍👧"]


@pytest.fixture(scope="module")
def codecs():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    return bpe.Codec(bpe.read_vocabulary(path)), Tokenizer.from_file(path)


@needs_tokenizers
def test_tokens_equal_the_library(codecs):
    own, library = codecs

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cn", "Co", "Cs"]), max_size=60))
    def same(text):
        ids = own.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)

    for text in ODD_TEXTS:
        same.hypothesis.inner_test(text or "")
    same()


@needs_tokenizers
def test_token_columns(spark, codecs):
    definition = bpe.read_vocabulary(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    table = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    rows = table.select("text", bpe.token_ids("text", definition).alias("ids")).select("*", bpe.decoded("ids", definition).alias("back")).collect()
    for row in rows:
        ids = codecs[0].encode(row.text or "")
        assert row.ids == ids.tolist() and row.back == codecs[0].decode(ids)


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_entities(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return (
        [("email", *m.span()) for m in EMAIL.finditer(text)]
        + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
        + [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    )


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="0123456789 .-+()@aé%", max_size=60))
def test_entities_equal_plain_patterns(text):
    assert personal_data.entities(text) == plain_entities(text)


def test_unseen_identifiers_are_found_by_context(spark):
    # All addresses and numbers here are made up for the test.
    docs = [(i, f"please write to contact address user{i}@mail.example.com now") for i in range(12)]
    docs += [(100, "new contact address AB-123456, thanks"), (101, "since version 10.250 it works"), (102, None), (103, ""), (100, "")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string")
    rows = personal_data.personal_data_report(table).collect()
    assert len(rows) == len(docs)
    spans = {(r.doc_id, r.spans) for r in rows if r.spans}
    assert (100, "id:20:29") in spans and (0, "email:32:54") in spans
    assert {i for i, _ in spans} == {*range(12), 100}
    assert personal_data.personal_data_report(table.limit(0)).count() == 0


def test_many_unseen_identifiers_do_not_spoil_their_context(spark):
    # All numbers here are made up for the test.
    verbs = ["call", "try", "use", "dial", "ring", "keep"]
    docs = [(i, f"{verbs[i % 6]} phone: +44 20 7946 {1000 + i} at the door") for i in range(12)]
    docs += [(100 + i, f"{verbs[i % 5]}{i} phone: 0207-946-{2000 + i} at the door") for i in range(40)]
    docs += [(200 + i, f"walk to the +44 20 7946 {3000 + i} or the part 55-{10000 + i} of the house and the road to the sea by the mill" + " of the" * 20) for i in range(8)]
    docs += [(300, "look at the 77-123456 now")]
    docs += [(400 + i, f"total sum +44 20 7946 {4000 + i}") for i in range(6)] + [(500 + i, f"total sum {i + 1},250.00") for i in range(9)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = personal_data.personal_data_report(table).collect()
    assert {r.doc_id for r in rows if "id:" in r.spans} == set(range(100, 140))


def test_identifiers_of_any_length_and_place_are_found(spark):
    # All numbers here are made up for the test.
    docs = [(i, f"Phone: +44 20 7946 {1000 + i} at the door") for i in range(12)]
    docs += [(100, "Phone: 0207-946-2000"), (101, "or by phone: 999"), (102, "my phone: " + "12-" * 30 + "7"), (103, "x" * 500 + " phone: 55-1234")]
    docs += [(200, "0207-946-2000 alone"), (201, "the phone: 2024 model"), (202, "room 999")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = personal_data.personal_data_report(table).collect()
    found = {r.doc_id: r.spans for r in rows if "id:" in r.spans}
    assert found == {100: "id:7:20", 101: "id:13:16", 102: "id:10:101", 103: "id:508:515"}


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@needs_tokenizers
def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice(["a", "bé", "c#", "d\n", "long"]) for _ in range(n)) for n in (5, 50, 500, 3000)]
    texts += ["The river ran past the old mill and the children who lived near it used to watch the boats in the long summer evenings until dark."] * 2
    texts += ["#@! $%^ " * 10 + " ".join(f"&{i}*" for i in range(40))]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = {r.doc_id: r for r in quality_rules.quality_report(table, path).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert rows[len(texts) - 2].kept and not rows[len(texts) - 1].kept and not rows[0].kept
    good = quality_rules.keep_good(table, path)
    assert good.columns == table.columns and {r.doc_id for r in good.collect()} == {i for i, r in rows.items() if r.kept}


@needs_tokenizers
def test_junk_of_any_length_goes_and_clean_documents_stay(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    report = quality_rules.quality_report(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    rows = report.where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    kept = {y: [r.kept for r in rows if r.quality == y] for y in (0, 1)}
    assert np.mean(kept[1]) > 0.98 and np.mean(kept[0]) < 0.15


PROSE = """The river ran past the old mill, and the children who lived near it used to watch the boats until dark. Nobody could say who had built the bridge.
When you open the window in the morning, the smell of bread comes up from the bakery, and the whole street seems to wake at the same time as the birds.
Die Kinder liefen durch den Wald bis an den See, wo ihr Großvater schon auf sie wartete und das Boot am Steg festgebunden hatte. Es war ein warmer Abend.
Wer heute noch Briefe schreibt, der nimmt sich Zeit für einen anderen Menschen, und das merkt man jedem Satz an, auch wenn er nur vom Wetter handelt und vom Garten.
Quand le train est enfin arrivé, il faisait déjà nuit et presque tous les voyageurs dormaient sur les bancs de la petite gare, leurs valises à côté d'eux.
Ma grand-mère disait toujours que la soupe est meilleure le lendemain, et nous faisions semblant de la croire pour ne pas avoir à finir nos assiettes le soir même.
El pueblo estaba en silencio cuando llegamos, y solo una mujer mayor barría la plaza delante de la iglesia mientras los perros dormían a la sombra de los árboles.
Mi hermano aprendió a nadar en el río antes de saber leer, y todavía hoy prefiere el agua fría de la montaña a cualquier playa llena de gente en verano.""".split("\n")


@needs_tokenizers
def test_ordinary_prose_in_four_languages_stays(spark):
    texts = PROSE + [" ".join(PROSE[i : i + 2]) for i in range(0, 8, 2)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.kept for r in quality_rules.quality_report(table, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect())


def labelled(marked, seed):
    """Sentences made up for the test; label 1 holds some of the ``marked`` words."""
    rng = random.Random(seed)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    texts, label = [], []
    for i in range(900):
        words = rng.choices(plain, k=60)
        for _ in range(4 if i % 2 else 0):
            words[rng.randrange(60)] = rng.choice(marked)
        texts.append(" ".join(words)), label.append(i % 2)
    return pa.array(texts), np.array(label)


def test_toxic_wording_is_told_from_held_out_texts():
    texts, label = labelled(["dreadfulword", "nastyphrase", "hatefulterm"], 4)
    model = toxicity.fit(texts[:700], label[:700], np.ones(700))
    assert ((model.score(texts[700:]) >= 0.5) == label[700:]).mean() > 0.95
    assert 0 <= model.score(pa.array([None, ""]))[0] <= 1
    same_opening = pa.array(["the same opening " * 60 + t for t in texts.to_pylist()])
    model = toxicity.fit(same_opening[:700], label[:700], np.ones(700))
    assert ((model.score(same_opening[700:]) >= 0.5) == label[700:]).mean() > 0.95
    empty = toxicity.fit(texts[:0], label[:0], np.ones(0))
    assert len(empty.score(texts[:3])) == 3


def test_quality_trees_on_held_out_texts():
    texts, label = labelled(["$$$", "###", "!!|"], 5)
    x = quality_classifier.statistics(texts)
    model = quality_classifier.fit(x[:700], label[:700], np.ones(700))
    assert ((model.score(x[700:]) >= 0.5) == label[700:]).mean() > 0.97
    assert len(model.score(quality_classifier.statistics(pa.array([None, "", "\n"])))) == 3
    assert quality_classifier.fit(x[:0], label[:0], np.ones(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_one_huge_text_leaves_the_rest_of_the_sample(spark, monkeypatch):
    monkeypatch.setattr(samples, "SAMPLE_CHARS", 1000)
    for huge in range(3):
        docs = spark.createDataFrame([(i, "x" * (2000 if i == huge else 10)) for i in range(20)], "doc_id long, text string")
        texts, label, _ = samples.labelled_sample(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as y"), "y")
        assert len(texts) == len(label) == 19
