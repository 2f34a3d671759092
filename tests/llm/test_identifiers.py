"""Identifiers in texts, undisguised against plain patterns, and disguised ones."""

import random
import re

from skytrace.llm.identifiers import all_spans, find_identifiers, passes_luhn

#: The undisguised kinds as plain patterns.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            if kind == "email" or (kind == "ip" and all(int(p) < 256 for p in found[0].split("."))) or (
                    kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits)) or (kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, found.start(), found.end()


def test_undisguised_identifiers_equal_the_plain_patterns():
    draw = random.Random(8)
    # Made-up strings that are dense in the characters of identifiers.
    for alphabet, share in (("ab.@-1", 3000), ("12.025", 3000), ("0 1-+(5).", 3000), ("4 0-", 500)):
        for _ in range(share):
            text = "".join(draw.choice(alphabet) for _ in range(40))
            assert [s[:3] for s in all_spans(text) if not s[3]] == list(plain_spans(text)), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_disguises_lead_back_to_the_source():
    # Made-up identifiers.
    disguised = ["alice at example dot com", "bob [at] mail (dot) example (dot) org", "аlice@exаmple.com", "dave\u200b@exa\u00admple.net",
                 "plus one five five five one two three four five six seven", "\uff11\uff19\uff12.168.1.1", "one nine two dot one six eight dot zero dot one",
                 "four one one one, one one one one one one one one one one one one", "carla arroba ejemplo punto es", "+1 (555) 555\u2011\uff10\uff1100"]
    for told in disguised:
        text = f"é🎉 Write: {told}, please"
        assert [text[s[1]:s[2]] for s in all_spans(text) if s[3]] == [told]
    clean = ["look at this dot matrix", "meet me at home point de vue", "one or two, six at most", "a@b.c", "Привет, как дела? 5 мая", "un point important"]
    assert not [s for text in clean for s in all_spans(text) if s[3]]


def test_documents_with_odd_texts(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "x@y.z", 0), (4, "5" * 300000 + "a" * 300000 + " x@y.z", 0), (4, "x@y.z", 0)]
    found = find_identifiers(spark.createDataFrame(rows, "doc_id long, text string, id int"))
    assert sorted((r["id"] or 0, len(r["spans"])) for r in found.collect()) == [(0, 1), (1, 0), (2, 0), (4, 1), (4, 1)]
    assert find_identifiers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
