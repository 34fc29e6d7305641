"""Edge-case rows for every table. All rows are synthetic, including the malformed ones."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

from taxaforge.sources.tables import SCHEMAS
from tests.tables import SMALL_DATA_DIR, append_rows, timestamp_at

HEALTH = "D006262"
# A second tree: its root's parent is missing from the table, and one species is nested in another.
TOP = 90_000_000
RANKS = [
    "no rank",
    "no rank",
    "superkingdom",
    "phylum",
    "phylum",
    "class",
    "order",
    "genus",
]
RANKS += ["species", "subspecies", "species"]


def body(**entries_by_rank) -> str:
    """Build a JSON response from (taxon_id, relative_abundance, scientific_name) lists by rank."""
    fields = ("taxon_id", "relative_abundance", "scientific_name")
    return json.dumps(
        {
            rank: [dict(zip(fields, entry)) for entry in entries]
            for rank, entries in entries_by_rank.items()
        }
    )


def make_run_row(
    run_id: str, disease: str | None, project: str = "odd", age: float | None = None
):
    return run_id, "amplicon", project, None, " f ", age, None, None, disease


PHENOTYPES = [
    ("DODD", "Ödd , name  with many/parts 😀", '# not a comment\r\n"quoted", twice\n')
]
PHENOTYPES += [("DNONE", "No runs", ""), ("DLONE", "No controls", None)]

TAXON_NODES = [(TOP + i, TOP + i - 1, rank, f"odd;{i}") for i, rank in enumerate(RANKS)]

RUN_METADATA = [
    make_run_row("case", "DODD"),
    make_run_row("case", "DODD"),
    make_run_row("case", None, age=3.0),
    make_run_row("control", HEALTH),
    make_run_row("far control", HEALTH, project="elsewhere"),
    make_run_row("two ages", "DODD", age=1.0),
    make_run_row("two ages", "DODD"),
    make_run_row("lower", "dodd"),
    make_run_row("silent", None),
    make_run_row("species only", "DODD"),
    make_run_row('a,"b"', "DLONE", project="lone"),
]

RUN_ABUNDANCE = [
    ("case", "amplicon", "genus", TOP + 7, "A", 10.0),
    ("case", "amplicon", "genus", TOP + 7, "A", 10.0),
    ("case", "amplicon", "genus", TOP + 7, "A ", 10.0),
    ("case", "amplicon", "genus", TOP + 7, None, 1e-9),
    ("case", "amplicon", "genus", TOP + 1, "shallow", 5.0),
    ("case", "amplicon", "genus", 99_999_999, "unlisted", 5.0),
    ("case", "amplicon", "species", 1, "the root of the other tree", 2.0),
    ("case", "amplicon", "species", TOP + 10, "nested", 2.0),
    ("case", "amplicon", "species", None, "no id", 2.0),
    ("case", "amplicon", "species", TOP + 8, "no value", None),
    ("case", "metagenome", "genus", -1, "unknown", 100.0),
    ("only sentinels", "other", "genus", 0, "others", 100.0),
    ("species only", "amplicon", "species", TOP + 9, "B", 1.0),
    *[
        (run_id, "amplicon", "genus", TOP + 6, "C", 50.0)
        for run_id in ("control", "far control", "two ages", "lower", 'a,"b"')
    ],
]

_SOUND = body(genus=[(TOP + 7, 1.5, "A")])
_ONE_LIST_ONLY = ' {"species": "none", "genus": [{"taxon_id": 7, "x": [1]}]}\n'
INVALID_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    '{"error": "no such run"}',
    '{"genus": null, "species": {}}',
    "{'genus': []}",
    _SOUND[:-1],
    _SOUND + "}",
    _SOUND + _SOUND,
    f"[{_SOUND}]",
]
RUN_PAYLOADS = [
    (
        -1,
        "case",
        "amplicon",
        timestamp_at(2),
        body(genus=[(TOP + 7, 1, "é")] * 2 + [(), (-1, 2)]),
    ),
    (-2, "case", "amplicon", timestamp_at(2), _SOUND),
    (-3, "case", "amplicon", timestamp_at(1), _SOUND),
    (-4, "control", "amplicon", timestamp_at(1), body(species=[])),
    (-4, "control", "amplicon", timestamp_at(1), body(species=[])),
    (-5, "lower", "amplicon", timestamp_at(1), _ONE_LIST_ONLY),
    (
        -6,
        "silent",
        "amplicon",
        timestamp_at(1),
        body(genus=[(TOP, 1e-7, None), (TOP + 10, 3), (5, 4)]),
    ),
    *[
        (-10 - i, "case", "amplicon", timestamp_at(9), text)
        for i, text in enumerate(INVALID_BODIES)
    ],
]

MATRIX_CELLS = [
    ("all zero", "odd a", 0.0, timestamp_at(1)),
    ("all zero", "never positive", None, timestamp_at(90)),
    ("negative", "odd a", -3.0, timestamp_at(1)),
    ("negative", "odd b", 0.25, timestamp_at(2)),
    ("negative", "odd b", 0.25, timestamp_at(2)),
    ("～", "odd b", 7.5, timestamp_at(3)),
    ("😀", "odd a", 2.0, timestamp_at(3)),
    ("alone", "odd a", 1e6, timestamp_at(4)),
    ("no label", "odd a", 2e6, timestamp_at(4)),
    ("null label", "unlabelled only", 1.0, timestamp_at(4)),
]

SAMPLE_LABELS = [
    (name, " odd\t  Class") for name in ("all zero", "negative", "～", "😀", "😀")
]
SAMPLE_LABELS += [("alone", ""), ("null label", None), ("not in the matrix", "ghost")]

SAVED_MODELS = [
    (
        "ties",
        "binarize",
        ["z", "a", "m"],
        ["odd a"],
        [0.0, 0.0, -1.0],
        [[1.0], [1.0], [2.0]],
    ),
    ("no features", "log1p", ["no", "yes"], [], [0.0], [[]]),
]

SCORED_SAMPLES = [
    (-1, "one class", "a", "a", [("a", 1.0)], timestamp_at(23.99)),
    (-2, "nothing usable", None, "a", None, timestamp_at(24)),
    (-3, "x", "a", "A", [("a", 0.0), ("A", -0.0), ("b", None)], timestamp_at(24)),
    (-3, "x", "a", "A", [("a", 0.0), ("A", -0.0), ("b", None)], timestamp_at(24)),
    (-3, "y", "A", "A", [("a", -0.0), ("A", 1.0)], timestamp_at(25)),
    (-3, "z", "a", None, [("a", 0.5)], timestamp_at(25)),
    (-3, "w", "a", "", [], timestamp_at(25)),
    *[
        (
            -4,
            str(i),
            "abc"[i % 2],
            "c",
            [("a", i // 4), ("b", -i), ("c", 1e300)],
            timestamp_at(i),
        )
        for i in range(13)
    ],
]

_MEANS = [0.7, 0.7 + 1e-12, 0.7 + 1e-8, None, 0.2]
FOLD_SCORES = [
    (-1, "default", i, "identity", "knn", "{}", fold, mean, None, 1.0)
    for i, mean in enumerate(_MEANS)
    for fold in (0, 0, 1, 2, 3, 4)
]
FOLD_SCORES += [(-2, "default", 0, "identity", "knn", "{}", 0, 1.0, 1.0, None)]


def make_study_lines(
    study: str, file_name: str, *lines: str | None, first: int = 0
) -> list[tuple]:
    role = "labels" if ".mf." in file_name else "matrix"
    return [
        (study, role, file_name, line_no, text)
        for line_no, text in enumerate(lines, first)
    ]


_BAD_VALUES = (" 1", "+1", "1d", "NaN", "na", ".", "1e", "٣", '"1,2"')
STUDY_FILES = [
    *make_study_lines(
        "messy",
        "messy.csv",
        ',"a,1",a,"say ""hi""",a\r',
        "007,1,0,NA,\r",
        "7,.5,5.,1e-3,0.0",
        '"x,y","2",0,"",1E+2',
        "007,9,9,9,9",
        "late,-1,0,0,0",
        "late,3,0,0,0",
        "zero,0,0,0,00",
        *[f"bad,{value},0,0,0" for value in _BAD_VALUES],
        '"open,1,1,1,1',
        "short,1",
        "long,1,1,1,1,1",
        ",1,1,1,1",
        "",
        "\r",
        None,
    ),
    *make_study_lines(
        "messy",
        "messy.mf.xls",
        "#SampleID\tlabel",
        "007\ta,b\textra",
        "007\ta,b",
        '"x,y"\t"c\td"\r',
        "7\ta,b",
        "7\tother",
        "#late\tc",
        "zero\ta,b",
        "late \tc",
        "late\t",
        "\tc",
        "lonely",
        'late\t"open',
        None,
    ),
    *make_study_lines("headless", "headless.csv", "a,1", "b,2", first=1),
    *make_study_lines("labels only", "x.mf.csv", "#SampleID,label", "a,b"),
    *make_study_lines("one class", "y.csv", "id,f", *[f"s{i},{i}" for i in range(12)]),
    *make_study_lines(
        "one class", "y.mf.csv", "#SampleID,label", *[f"s{i},same" for i in range(12)]
    ),
]


def write_edge_case_tables(folder: Path) -> str:
    """Write tables containing only the edge-case rows."""
    return append_rows(
        folder,
        phenotypes=PHENOTYPES,
        taxon_nodes=TAXON_NODES,
        run_metadata=RUN_METADATA,
        run_abundance=RUN_ABUNDANCE,
        run_payloads=RUN_PAYLOADS,
        matrix_cells=MATRIX_CELLS,
        sample_labels=SAMPLE_LABELS,
        saved_models=SAVED_MODELS,
        study_files=STUDY_FILES + STUDY_FILES[:3],
        feature_taxonomy=[
            ("s", "f", text) for text in (None, None, "", ";", "a; b;;d;e;f;g;h")
        ],
        scored_samples=SCORED_SAMPLES,
        fold_scores=FOLD_SCORES,
    )


def write_small_tables_with_edge_cases(folder: Path) -> str:
    """Write the smallest shared test tables combined with the edge-case rows."""
    write_edge_case_tables(folder)
    for name in SCHEMAS:
        shutil.copyfile(
            f"{SMALL_DATA_DIR}/{name}.parquet",
            folder / f"{name}.parquet" / "shared.parquet",
        )
    return str(folder)
