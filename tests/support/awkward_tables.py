"""Generate random source tables from small pools of edge-case values to force duplicate keys and key collisions.

All data is synthetic, including the deliberately malformed JSON.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.support.plain_json import Number, to_compact_json

PROJECTS = ["p", "P", "007", "_hidden", "a b+c%20=é", "x:y*[z]", ".dot"]
INVALID_PROJECTS = ["a/b", "", ".", ".."]
SPAN_IDS = [None, "", "007", "7", "é", "🙂", "\uffee", *(f"s{i}" for i in range(14))]
NAMES = [
    None,
    "",
    "Correctness",
    "correctness",
    "CORRECTNESS",
    "QA Check",
    "qa-check",
    "Tone",
    " ",
    "a.b",
    "`${v}`",
    "QUALITÉ",
]
LABELS = [
    None,
    None,
    "",
    " ",
    "\u00a0\n",
    "correct",
    "incorrect",
    "correct",
    " Correct ",
    "007",
    "🙂",
    "\uffee",
]
SCORES = [None, None, float("nan"), float("inf"), 0.0, -0.0, 0.25, 0.5, 1.0, 1e-7, -3.0]
ANNOTATOR_KINDS = ["HUMAN", "HUMAN", "HUMAN", "LLM", "LLM", "CODE", "human", None]
EXAMPLE_IDS = [None, "", "e1", "e2", "e3", "7", "None", "True"]
DATASET_IDS = ["d1", "d2", "D2", "007", "x_examples", "", "a/b", "d3", "d4"]
DATASET_NAMES = [None, "", "taken", "Taken", "shared", "shared", "d1", "own/é "]
NUMBERS = [
    Number(text)
    for text in ("0", "-0", "7", "1.50", "1e3", "0.00001", "12345678901234567890123")
]
STRINGS = [
    "",
    " ",
    "\u2003yes\n",
    "Yes",
    "é🙂",
    'q"\\u',
    "|",
    "1|",
    "null",
    "1 x",
    '{"k": 1}',
    "[1, null]",
    "<generator object g>",
]
SCALARS = [None, True, False, *NUMBERS, *STRINGS]
KEYS = ["k", "K", "id", "a.b", "", "é🙂", "answer", "input", "created_at", "updated_at"]
ATTRIBUTE_KEYS = [
    "a.documents",
    ".documents",
    "a.Documents",
    "a_documents",
    "t.parameters",
    "t_parameters",
    "name",
    "status",
    "k",
]
# Each timestamp is a boundary value: the Unix epoch, an age limit, a cutover or a clock change.
BASE_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC)
    for day in [
        (1970, 1, 1),
        (2024, 1, 5),
        (2024, 1, 15),
        (2024, 1, 20),
        (2024, 2, 1),
        (2024, 2, 5),
        (2024, 2, 15),
    ]
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(minutes=60),
]


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def some(self, probability, **fields):
        """Return a dict that includes each field with the given probability, in random order."""
        return {
            key: value
            for key, value in self.sample(list(fields.items()), len(fields))
            if self.random() < probability
        }

    def value(self, depth=0):
        draw = self.random()
        if draw < 0.5 or depth > 3:
            return self.choice(SCALARS)
        if draw < 0.65:
            return [self.value(depth + 1) for _ in range(self.randrange(3))]
        return {
            key: self.value(depth + 1) for key in self.sample(KEYS, self.randrange(4))
        }

    def text(self, value, damage=0.1):
        """Serialise a value to JSON with random formatting, corrupting the result with probability `damage`."""
        item_separator = self.pick(",", " ,\n ")
        key_separator = self.pick(":", " : ")
        text = self.pick("", " \n") + to_compact_json(
            value, item_separator, key_separator, self.random() < 0.5
        )
        return (
            self.pick(text[:-1], text + " x", text + "]", "", "NaN")
            if self.random() < damage
            else text
        )

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def time(self):
        return self.maybe(self.choice(BASE_TIMESTAMPS) + self.choice(TIME_OFFSETS))

    def ordered(self, rows):
        """Assign each row a unique `ord` value, in random order and with both small and very large gaps."""
        ordinals = {
            self.randrange(-50, 50) << self.pick(0, 0, 14, 20, 45, 56)
            for _ in range(50)
        }
        ordinals |= set(range(100, 100 + len(rows)))
        return [
            {**row, "ord": ordinal}
            for row, ordinal in zip(rows, self.sample(sorted(ordinals), len(rows)))
        ]

    def attributes(self):
        document = self.some(
            0.9,
            **{
                "document.id": self.pick("d1", "d2", "é", Number("1")),
                "document.score": self.choice(SCALARS),
            },
        )
        documents = self.pick(
            document, [document, None, document, "x"], [], self.value()
        )
        base_attributes = {
            key: self.value() for key in self.sample(ATTRIBUTE_KEYS, self.randrange(4))
        }
        return base_attributes | self.some(
            0.5,
            **{
                "attributes.retrieval.documents": self.pick(
                    documents, self.text(documents)
                )
            },
        )

    def span(self):
        start_time = self.time()
        return {
            "project": self.pick(
                "p", "p", "P", self.choice([*PROJECTS, *INVALID_PROJECTS, "unlisted"])
            ),
            "span_id": self.choice(SPAN_IDS),
            "trace_id": self.pick(None, "", "t1", "t2", "t3"),
            "parent_id": self.pick(
                None,
                self.choice(SPAN_IDS),
                self.choice(SPAN_IDS),
                self.choice([*SPAN_IDS, "gone"]),
            ),
            "name": self.pick(None, "", "chat", 'é"\n🙂'),
            "span_kind": self.pick("LLM", "LLM", "LLM", "llm", "UNKNOWN", None),
            "start_time": start_time,
            "end_time": self.pick(
                self.time(),
                start_time
                and start_time + timedelta(microseconds=self.randrange(10**7)),
            ),
            "status_code": self.pick("OK", "OK", "ERROR", "error", None),
            "status_message": self.pick(
                None, " ", f"Timeout after {self.randrange(99)} ms"
            ),
            "session_id": self.pick(None, "", "anonymous", "anonymous"),
            "model": self.pick(None, "unknown", "m1", "m1", "m1"),
            "prompt_tokens": self.maybe(self.randrange(50)),
            "completion_tokens": self.maybe(self.pick(0, self.randrange(50))),
            "attributes": self.maybe(
                self.text(self.pick(*[self.attributes()] * 5, self.value()))
            ),
        }

    def feedback(self):
        return {
            "project": self.pick("p", self.choice([*PROJECTS, *INVALID_PROJECTS])),
            "span_id": self.pick(
                "s0", self.choice(SPAN_IDS), self.choice([*SPAN_IDS, "gone"])
            ),
            "annotation_name": self.pick("Correctness", *NAMES),
            "annotator_kind": self.choice(ANNOTATOR_KINDS),
            "label": self.choice(LABELS),
            "score": self.choice(SCORES),
            "explanation": self.pick(None, None, "", " ", "why", "a | b"),
            "annotator": self.pick(None, "", "u1", "u2", "u3"),
            "created_at": self.time(),
        }

    def feedback_record(self, span_keys=("context.span_id",)):
        fields = {
            **{key: self.choice([*SPAN_IDS[:9], Number("7")]) for key in span_keys},
            "annotation_name": self.choice([*NAMES, Number("5")]),
            "annotator_kind": self.choice(ANNOTATOR_KINDS),
            "result.label": self.pick(
                self.choice(LABELS), self.choice(LABELS), self.value()
            ),
            "result.score": self.pick(
                None,
                self.choice(NUMBERS),
                "0.5",
                "-3",
                "1e3",
                "1.",
                " 1",
                "1\n",
                "n/a",
                True,
                [],
            ),
            "result.explanation": self.pick(None, "", "why", self.value()),
        }
        return self.some(0.9, **fields)

    def span_record(self, omitted_keys):
        timestamps = [
            None,
            1704067200123,
            -1,
            "2024-02-05T18:07:03.496946Z",
            "2024-02-05T18:07:03+01:30",
            "2024-03-10T02:30:00",
            "soon",
            True,
        ]
        fields = {
            "context.span_id": self.choice([*SPAN_IDS[:9], Number("7")]),
            "context.trace_id": self.pick(None, "t1", "7", Number("7"), True),
            "name": self.pick(None, "chat", self.value()),
            "status": self.pick(None, "done"),
            "status_code": self.pick(None, "OK", "ERROR"),
            "start_time": self.choice(timestamps),
            "end_time": self.choice(timestamps),
            "t.parameters": self.value(),
        }
        return self.some(
            0.8,
            **{key: value for key, value in fields.items() if key not in omitted_keys},
        )

    def run(self):
        example_id = self.pick(*EXAMPLE_IDS, "e1", "e2", "e3", "gone", Number("7"))
        output_fields = self.some(
            0.4,
            **{
                key: self.pick("yes", self.value())
                for key in ("output", "result", "response", "answer")
            },
        )
        id_fields = {
            key: self.pick(*EXAMPLE_IDS, Number("7"), True)
            for key in ("example_id", "exampleId", "example", "id")
        }
        extra_fields = self.some(
            0.3,
            **id_fields,
            experiment_id="x",
            trace_id=self.pick("t1", "t2", "", "gone", None),
            error=self.value(),
        )
        return self.pick(
            *[
                self.some(0.8, dataset_example_id=example_id)
                | extra_fields
                | output_fields
            ]
            * 9,
            self.value(),
        )

    def experiment(self):
        name_fields = {
            key: self.pick(None, "", " ", "base", "base", Number("1"))
            for key in ("project_name", "name", "experiment_id")
        }
        return self.some(
            0.5,
            **name_fields,
            id=self.pick(None, "own", Number("1")),
            meta=self.value(),
        )

    def example_record(self):
        return self.some(
            0.8,
            id=self.choice(EXAMPLE_IDS),
            input=self.value(),
            output=self.value(),
            metadata=self.value(),
        )

    def file(self, records):
        return self.text(
            self.pick(*[records] * 12, [], {"data": records}, [*records, None]),
            damage=0.06,
        )

    def archive(self):
        files = {
            "readme.txt": "hi",
            "projects/traces.json": "[]",
            "datasets/datasets.json": '[{"id":"d1"}]',
            "datasets/dataset_d1_examples.json": '[{"id":"e1","input":"flat layout"}]',
            "projects/old/backup/traces.json": "[]",
        }
        for project in [*PROJECTS, *(f"q{i}" for i in range(12))]:
            omitted_keys = self.pick(
                (), ("status",), ("status",), ("status", "status_code"), ("name",)
            )
            contents = {
                "project_metadata.json": self.text(self.value(), damage=0.3),
                "traces.json": self.file(
                    [
                        self.span_record(omitted_keys)
                        for _ in range(self.randrange(1, 12))
                    ]
                ),
                "evaluations.json": self.file(
                    [self.feedback_record() for _ in range(self.randrange(20))]
                ),
                "annotations.json": self.file(
                    [
                        self.feedback_record(
                            self.pick(["context.span_id"], ["context.span_id"], [])
                        )
                        for _ in range(20)
                    ]
                ),
            }
            files |= {
                f"projects/{project}/{name}": content
                for name, content in self.some(0.9, **contents).items()
            }
        dataset_ids = [
            dataset_id for dataset_id in DATASET_IDS if "/" not in dataset_id
        ]
        for folder in [*PROJECTS, "f1", "f2", "f3"]:
            dataset_names = [*DATASET_NAMES, *(f"{folder}{i}" for i in range(6))]
            datasets = [
                {"id": self.choice([*dataset_ids, None])}
                | self.some(0.8, name=self.choice(dataset_names))
                for _ in range(8)
            ]
            contents = {"datasets.json": self.file(datasets)}
            for dataset_id in dataset_ids:
                experiments = [
                    self.some(
                        1,
                        **self.experiment(),
                        **self.some(
                            0.9,
                            task_runs=self.pick(
                                *[[self.run() for _ in range(6)]] * 6, self.value()
                            ),
                        ),
                    )
                    for _ in range(self.randrange(5))
                ]
                contents[f"dataset_{dataset_id}_experiments.json"] = self.file(
                    experiments
                )
                contents[f"dataset_{dataset_id}_examples.json"] = self.file(
                    [self.example_record() for _ in range(self.randrange(12))]
                )
            files |= {
                f"datasets/{folder}/{name}": content
                for name, content in self.some(0.85, **contents).items()
            }
        return [
            {
                "path": path,
                "content": content,
                "modified_at": self.choice(BASE_TIMESTAMPS),
            }
            for path, content in files.items()
        ]

    def response(self):
        resource = self.pick(
            "projects", "datasets", "examples", "feedback", "feedback", "feedback"
        )
        subject = self.pick(None, "p", "P", "keyless")
        if resource == "feedback":
            span_keys = (
                []
                if subject == "keyless"
                else self.sample(["context.span_id", "span_id"], self.randrange(3))
            )
            items = [self.feedback_record(span_keys) for _ in range(self.randrange(5))]
        else:
            items = [
                self.pick(
                    self.some(0.8, id=self.choice(SCALARS), name=self.choice(SCALARS)),
                    self.value(),
                )
                for _ in range(3)
            ]
        body = self.pick(
            *[{"data": items}] * 4,
            {"data": {"examples": items}},
            {"data": {"examples": items}},
            {"data": [*items, "x"]},
            items,
        )
        status = self.pick(*[200] * 6, 500, None)
        return {
            "resource": resource,
            "subject": subject,
            "http_status": status,
            "fetched_at": BASE_TIMESTAMPS[1],
            "body": self.maybe(self.text(body)),
        }


def generate_edge_case_tables(seed):
    gen = _RandomDataGenerator(seed)
    spans = [gen.span() for _ in range(400)]
    spans += gen.sample(spans, 40)
    deeply_nested = {"leaf": "bottom"}
    for _ in range(60):
        deeply_nested = {"k": deeply_nested}

    def make_example():
        source_span = gen.some(
            0.9,
            project=gen.pick("p", "P", Number("7")),
            span_id=gen.choice([*SPAN_IDS, "gone"]),
        )
        json_fields = {
            "input": gen.pick(*[gen.value()] * 20, deeply_nested),
            "output": gen.pick(
                {"answer": gen.pick("YES ", "", None)}, "yes", gen.value()
            ),
            "metadata": gen.pick(source_span, gen.value()),
        }
        key_fields = {
            "dataset_id": gen.choice([*DATASET_IDS[:-1], "unlisted"]),
            "example_id": gen.choice(EXAMPLE_IDS),
        }
        return (
            key_fields
            | {name: gen.maybe(gen.text(value)) for name, value in json_fields.items()}
            | {"updated_at": gen.time()}
        )

    def make_experiment():
        detail = gen.pick(
            *[gen.experiment() | gen.some(0.2, task_runs=[gen.run()])] * 6, gen.value()
        )
        id_fields = {
            "dataset_id": gen.choice([*DATASET_IDS, "unlisted"]),
            "listed_id": gen.pick(None, "", *["x1"] * 5, 'é"🙂'),
        }
        return id_fields | {"detail": gen.maybe(gen.text(detail))}

    def make_task_run(experiment):
        dataset_id = gen.pick(*[experiment["dataset_id"]] * 9, "d1")
        return {
            "dataset_id": dataset_id,
            "experiment_key": experiment["ord"],
            "run": gen.text(gen.run(), damage=0.05),
        }

    def make_target_span(span):
        base_span = gen.pick(span, span, gen.span())
        project = gen.pick(*[span["project"]] * 9, "target only")
        key_fields = {"project": project, "span_id": span["span_id"] or "extra"}
        return base_span | key_fields | {"indexed_at": gen.pick(None, gen.time())}

    def make_ledger_row(project):
        counts = {
            "trace_count": gen.randrange(9),
            "evaluations_count": gen.pick(None, 0, 3),
        }
        status_fields = {
            "status": gen.pick("imported", "skipped", "failed"),
            "message": 'é"🙂',
        }
        return (
            {"project": project, "import_date": "2024-01-01T00:00:00"}
            | status_fields
            | counts
        )

    experiments = gen.ordered([make_experiment() for _ in range(70)])
    responses = [
        row | {"response_id": row["ord"]}
        for row in gen.ordered([gen.response() for _ in range(500)])
    ]
    target_spans = [make_target_span(span) for span in gen.sample(spans, 90)]
    return {
        "projects": [
            {"project": name, "metadata": gen.maybe(gen.text(gen.value(), 0.3))}
            for name in [*PROJECTS, *INVALID_PROJECTS, "idle"]
        ],
        "spans": gen.ordered(spans),
        "feedback": gen.ordered([gen.feedback() for _ in range(1200)]),
        "datasets": [
            {
                "dataset_id": dataset_id,
                "ord": gen.randrange(4),
                "name": gen.choice(DATASET_NAMES),
            }
            for dataset_id in DATASET_IDS
        ],
        "examples": gen.ordered([make_example() for _ in range(250)]),
        "experiments": experiments,
        "task_runs": gen.ordered(
            [make_task_run(gen.choice(experiments[:60])) for _ in range(700)]
        ),
        "api_responses": responses + gen.sample(responses, 15),
        "archive_files": gen.archive(),
        "import_ledger": [
            make_ledger_row(project)
            for project in ["P", "q0", "q1", "q2", "q3", "retired"]
        ],
        "target_spans": target_spans + target_spans[:10],
        "target_datasets": [
            {"name": name, "target_id": f"t-{name}"}
            for name in ("taken", "D2", "shared ")
        ],
    }
