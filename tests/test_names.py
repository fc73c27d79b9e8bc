"""Misspelt labels and identities of people, on names made up for the tests."""

import itertools
import random

from curul.operators.similarity import nearest_texts, piece_keys
from curul.plans import names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_texts_equal_all_pairs(spark):
    rng = random.Random(4)
    text = lambda: "".join(rng.choice("abñ-") for _ in range(rng.randrange(0, 9)))
    known, labels = {text() for _ in range(60)}, {text() for _ in range(120)} | {"", "zzzzzz"}
    got = nearest_texts(spark.createDataFrame([(t,) for t in [*labels, None, "ab"]], "t string"), spark.createDataFrame([(t,) for t in known] + [(None,)], "n string"))
    expected = set()
    for label in labels | {"ab"}:
        distance = {name: edits(label, name) for name in known}
        least = min(distance.values())
        expected |= {(label, name, d) for name, d in distance.items() if d == least <= 2}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_long_texts_equal_all_pairs(spark):
    rng = random.Random(5)

    def changed(text):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "a", "ñ", "b"]) + text[at + rng.randrange(2):]
        return text

    known = {"".join(rng.choice("abñ-") for _ in range(rng.randrange(8, 34))) for _ in range(60)}
    known |= {changed(text) for text in known}
    labels = {changed(rng.choice(sorted(known))) for _ in range(300)}
    expected = set()
    for label in labels:
        distance = {name: edits(label, name) for name in known}
        least = min(distance.values())
        expected |= {(label, name, d) for name, d in distance.items() if d == least <= 2}
    got = nearest_texts(spark.createDataFrame([(t,) for t in labels], "t string"), spark.createDataFrame([(t,) for t in known], "n string"))
    assert {tuple(r) for r in got.collect()} == expected


def test_a_text_has_few_keys(spark):
    text = spark.createDataFrame([("maria-elena-quispe-mamani" * 2,)], "t string")
    assert piece_keys(text, "t", 2, True).count() + piece_keys(text, "t", 2, False).count() <= 60


def test_corrected_names(spark):
    known = spark.createDataFrame([("rosa-paz-soto",), ("rosa-paz-sota",), ("juan-cruz-vera",)], "name string")
    labels = [("rosa-paz-sot",), ("jaun-cruz-vera",), ("juan-cruz-vera",), ("ana-luz",)]
    got = {tuple(r) for r in names.corrected_names(spark.createDataFrame(labels, "l string"), known).collect()}
    assert got == {("rosa-paz-sot", None, 1, 2), ("jaun-cruz-vera", "juan-cruz-vera", 2, 1), ("juan-cruz-vera", "juan-cruz-vera", 0, 1), ("ana-luz", None, None, 0)}


def test_identities(spark):
    rows = [
        (9, "00123", "Ana", "Paz", "Soto", "1980-01-02"), (9, "777", "Ana", "Paz", "Soto", "1980-01-02"),
        (8, "123", "A.", "Paz", "Soto", "1981-01-01"), (7, None, " ANA ", "PAZ", "Sotó", "02/01/1980"),
        (6, "S/N", "Ana", "Paz", "Soto", "1980-13-02"), (5, "S/N", "Ana", "Paz", "Soto", None),
        (4, "777", "Eva", "Rey", None, "1990-05-05"), (3, None, "?", "", None, "1980-01-02"), (2, "99999999999999", "!", "", None, "1980-01-02"),
        (1, "099999999999999", "Leo", "Gil", None, "1970-01-01"),
    ]
    schema = "hoja_vida_id long, id_dni string, id_nombres string, id_apellido_paterno string, id_apellido_materno string, nacimiento_fecha string"
    got = {r[0]: (r[1], r[2]) for r in names.identities_frame(spark.createDataFrame(rows + rows[:3], schema)).collect()}
    assert got == {9: (4, 4), 8: (4, 4), 7: (4, 4), 4: (4, 4), 6: (6, 1), 5: (5, 1), 3: (3, 1), 2: (1, 2), 1: (1, 2)}
