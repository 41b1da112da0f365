"""Quality measures against a plain Python version, and the rule cascade, over small texts made up here."""

import random
import re

import pytest

from ledgerlake.llm import qualityrules

SCHEMA = "doc_id bigint, text string, n_words string"


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "Lo", "é", "ring", "😀", "x&"]) for _ in range(rng.randint(1, 4)))
    texts = [None, "", " \n\t\r ", "one", "a b c", "x " * 7, "x " * 8, "x " * 9, "x " * 30, "#*$%&|<>", "q\n\nq\n q\nq\r\nq"]
    for n in (5, 16, 17, 40, 300):
        passage = [word() for _ in range(n)]
        middle = [word() for _ in range(12)]
        texts += [" ".join(passage), "\x0b".join(passage + middle + passage), "\n".join([" ".join(passage)] * 3)]
        texts.append("  ".join(passage[:9] + middle + passage[:9] + passage[2:11]))
    return texts


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    passages = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    held = {p for p in passages if passages.count(p) > 1}
    repeated = {i + k for i, p in enumerate(passages) if p in held for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_the_plain_version(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(1, "", None)], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in qualityrules.measure(table).drop("text").collect())
    assert got == sorted([(i, *plain_measures(t)) for i, t in enumerate(texts)] + [(1, *plain_measures(""))])


def good_text(rng):
    return " ".join(rng.choice(["river", "stone", "under", "walks", "the", "quiet", "seven"]) + str(rng.choice("abcdef")) for _ in range(60))


BAD = {
    "symbols": lambda t: t.replace(" ", " % ", 12),
    "word_length": lambda t: " ".join("a" + w[0] for w in t.split()),
    "repeated_lines": lambda t: t + "\nagain" * 8,
    "stutter": lambda t: " ".join(w + " " + w for w in t.split()),
    "capitals": str.upper,
    "words_without_letters": lambda t: " ".join(f"{w} {i}1234" for i, w in enumerate(t.split())),
    "cut_off_lines": lambda t: t.replace(" ", "...\n", 9) + " …",
    "list_lines": lambda t: "- " + t.replace(" ", "\n- "),
}


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(8)
    rows = [(i, good_text(rng), None) for i in range(60)]
    rows += [(100 + i, spoil(good_text(rng)), None) for i, spoil in enumerate(BAD.values())]
    return spark.createDataFrame(rows + [(200, "too short", None), (201, None, None)], SCHEMA)


def test_every_rule_finds_its_fault_and_good_text_stays(mixed):
    measured = qualityrules.measure(mixed)
    for i, name in enumerate(BAD):
        found = {r.doc_id for r in measured.where(qualityrules.first_failed_rule([name]) == name).collect()}
        assert 100 + i in found and all(doc >= 100 for doc in found), name
    kept = qualityrules.apply_rules(mixed).where("failed_rule is null")
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_estimates_decide_the_order():
    e = qualityrules.RuleEstimate
    found = [e("slow", 4.0, 0.5), e("useless", 1.0, 0.0), e("quick", 1.0, 0.3), e("cheap and useless", 0.5, 0.0)]
    assert qualityrules.by_worth(found) == ["quick", "slow", "cheap and useless", "useless"]


def test_later_rules_are_not_evaluated_for_rejected_documents(spark, mixed):
    rules = {"any": "n_words > 0", "breaks": "raise_error('evaluated') is null"}
    cascade = lambda order: qualityrules.measure(mixed).select(qualityrules.first_failed_rule(order, rules).alias("r"))
    assert {r.r for r in cascade(["any", "breaks"]).collect()} == {"any", "too_short_or_repetitive"}
    with pytest.raises(Exception, match="evaluated"):
        cascade(["breaks", "any"]).collect()


def test_estimates_see_what_a_rule_rejects(mixed):
    found = {e.name: e for e in qualityrules.estimate_rules(mixed, {"all": "true", "none": "false"}, sample_rows=1000)}
    assert found["all"].rejected == 1 and found["none"].rejected == 0
    assert min(e.seconds for e in found.values()) > 0


def test_report_and_empty_table(spark, mixed, tmp_path):
    mixed.write.parquet(f"{tmp_path}/some/documents.parquet")
    report = qualityrules.quality_rule_report(spark, f"{tmp_path}/some")
    for r in report.collect():
        base_failed = r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words
        assert r.base_failed == base_failed and not (base_failed and r.kept)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "MapIn" not in plan
    mixed.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert qualityrules.quality_rule_report(spark, f"{tmp_path}/none").count() == 0
