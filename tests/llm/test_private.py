"""Personal data: fixed patterns by definition, learnt contexts, redaction. All personal data are made up for the test."""

import random
import re

from bookflow.llm.private import redact, with_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def by_definition(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            passes = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if passes[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def test_base_spans(spark):
    draw = random.Random(7)
    parts = ["a.b", "@", "x-1.org", ".", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-9999", "192.168.0.1", "256", "007", "%", " ", "é😀", "￿", "-"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 12))) for _ in range(2000)]
    texts += ["1" * 30_000, "1 " * 30_000, "a" * 100_000 + "@b.c", "", "1.2.3.4.5.6.7.8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "base long, text string")
    for row in with_spans(docs).collect():
        assert [tuple(s) for s in row["base"]] == by_definition(row["row"]["text"]), row["row"]["text"][:200]


def test_contexts_find_unseen_identifiers_and_redaction(spark):
    rows = [(i, f"You can write to member.{i}@mail.example.com today", 0, "x") for i in range(20)]
    rows += [(20, "You can write to QX-77120 today, not about item 1234567", 0, None), (21, None, None, None), (22, "", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    found = {r["doc_id"]: r for r in redact(docs).collect()}
    assert found[3]["text"] == "You can write to <email> today" and found[3]["n_chars"] == 30
    assert found[20]["text"] == "You can write to <other> today, not about item 1234567"
    assert found[21]["text"] is None and found[22]["text"] == "" and len(found) == 23
    assert redact(docs.limit(0)).count() == 0


def test_every_kind_of_find_teaches_its_context(spark):
    letters = "abcdefghijkl"
    rows = [f"Please call us on +1 (743) 555-38{i} soon" for i in range(10, 20)]
    rows += [f"Please write to {a}nna@mail.example.com soon" for a in letters]
    rows += ["Please call us on 0301234567 soon", "Please write to QX-77120 soon", "Please look at item 1234567 soon"]
    found = [r["text"] for r in redact(spark.createDataFrame([(t,) for t in rows], "text string")).collect()]
    assert {"Please call us on <other> soon", "Please write to <other> soon", "Please look at item 1234567 soon"} <= set(found)


def test_later_entries_of_a_list_and_starts_of_texts_have_contexts(spark):
    rows = [f"my phone: +1 (743) 555-38{i} fax: +1 (743) 555-48{i}" for i in range(10, 20)]
    rows += [f"Mail: {a}nna@mail.example.com" for a in "abcdefghijkl"]
    rows += ["my phone: 0301234567 fax: 0301234568", "Mail: QX-77120"]
    found = [r["text"] for r in redact(spark.createDataFrame([(t,) for t in rows], "text string")).collect()]
    assert {"my phone: <other> fax: <other>", "Mail: <other>"} <= set(found)
