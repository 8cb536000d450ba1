import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from layerlens.llm import sharding
from layerlens.llm.chat import read_back, reply_examples
from layerlens.llm.contamination import find_leaks
from layerlens.llm.line_dedup import drop_shared_lines
from layerlens.llm.sharding import shard_rows

SPACES = " \t\n\x0b\x0c\r"


def plain_line_dedup(rows):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    return sorted((i, "\n".join(line for line in (text or "").split("\n") if len(holders[key(line)]) < 2 or min(holders[key(line)]) == i))
                  for i, text in rows)


def test_shared_lines_stay_in_the_first_document_only(docs):
    line, other = "A line that is shared", "ÉTÉ is not été, été"
    rows = [(5, f"{line}\nown line of five\n"), (2, f"x\n  {line.upper()}\t\n{line}"), (9, f"{other}\nshort\n{line}"), (4, f"{other.lower()}\nshort"),
            (6, None), (7, ""), (8, "\n\n")]
    got = drop_shared_lines(docs(rows).withColumn("n_lines", F.lit("old")))
    assert got.columns == ["doc_id", "text", "lang", "shard", "n_lines", "n_dropped"]
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == plain_line_dedup(rows)
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in got.collect()}[9] == (3, 1)


def test_shared_lines_with_repeated_rows_and_missing_ids(docs):
    line = "the very same line"
    got = drop_shared_lines(docs([(1, line), (1, line), (2, line), (None, line)])).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == [("1", line), ("1", line), ("2", ""), ("None", "")]
    assert drop_shared_lines(docs([])).count() == 0


def test_a_very_long_text_that_loses_half_its_lines(docs):
    text = "\n".join(f"line number {i}" if i % 2 else f"own {i}" for i in range(60_000))
    got = {r["doc_id"]: r for r in drop_shared_lines(docs([(1, text), (2, text)])).collect()}
    assert got[1]["text"] == text and got[2]["n_dropped"] == sum(len(line) >= 10 for line in text.split("\n"))
    assert got[2]["text"] == "\n".join(line for line in text.split("\n") if len(line) < 10)


def test_shards_are_even_and_slots_gapless(docs):
    rows = docs([(i, "t") for i in range(500)] + [(7, "t")] * 300 + [(None, "t")] * 5).select("doc_id", "lang", "shard")
    slots = defaultdict(list)
    for r in shard_rows(rows, "doc_id", 6).collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [134] * 5 + [135]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(rows.limit(0), "doc_id", 6).count() == 0


def test_copies_keep_gapless_slots_when_expanded_in_short_runs(docs, monkeypatch):
    monkeypatch.setattr(sharding, "RUN", 7)
    rows = docs([(1, "t")] * 100 + [(i, "t") for i in range(2, 30)]).select("doc_id")
    slots = {}
    for r in shard_rows(rows, "doc_id", 3).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [42, 43, 43]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_moves_few_keys_when_loads_may_differ(docs):
    rows = docs([(i, "t") for i in range(3000)]).select("doc_id")
    before, after = ({r["doc_id"]: r["shard"] for r in shard_rows(rows, "doc_id", n, slack=0.5).collect()} for n in (9, 10))
    assert sum(before[i] != after[i] for i in before) < 900


def test_examples_read_back_exactly(spark):
    # Made-up turns that hold control strings of chat templates.
    odd = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|says|>", "<\\|end|> <\\\\s> [\\INST] <", "", "a\nb <<SYS>>", "[", "\\"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)] + [(2, 0, "user", "no reply"), (3, 1, None, None), (3, 1, None, None), (None, 0, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    examples = reply_examples(table)
    back = {r["conv_id"]: r for r in read_back(examples).collect()}
    assert [(t["role"], t["text"]) for t in back[1]["turns"]] == [(r, t) for _, _, r, t in turns[:7]]
    assert back[1]["learnt"] == "".join(odd[1::2]) and back[2]["learnt"] == "" and back[None]["learnt"] == "x"
    assert [(t["role"], t["text"]) for t in back[3]["turns"]] == [("", "")] * 2
    first = examples.where("conv_id = 1").orderBy("example").first()
    assert first["n_turns"] == 2 and first["context"].endswith("<|turn|>assistant<|says|>")
    assert reply_examples(table.limit(0)).count() == 0


def test_leaks_with_other_values_but_not_with_mixed_ones(spark, docs):
    # Made-up benchmark question.
    item = "In the morning Anna packs 12 boxes of ripe apples for the market while Peter packs 30 boxes and Anna then sells 12 boxes to a baker."
    changed = item.replace("Anna", "Maria").replace("12", "45").replace("30", "7")
    mixed = item.replace("Anna packs 12", "Maria packs 45").replace("Anna then", "Olga then")
    filler = "Nothing to see in this long and quiet text about rivers. "
    rows = [(1, filler + item), (2, filler + changed + "\n" + filler), (3, mixed), (4, filler * 5), (5, None), (6, ""), (7, item.upper()), (None, item)]
    benchmark = spark.createDataFrame([(10, item), (11, "too short"), (12, None)], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["changed"] for r in find_leaks(docs(rows), benchmark).collect()}
    assert got[1, 10] is got[7, 10] is False and got[2, 10] is True
    assert not {3, 4, 5, 6} & {d for d, _ in got}
    assert find_leaks(docs([]), benchmark).count() == 0 and find_leaks(docs(rows), benchmark.limit(0)).count() == 0


def test_short_questions_and_a_changed_word_are_found_at_every_position(spark, docs):
    # Made-up benchmark questions.
    items = {1: "What is the capital of France?", 2: "Who wrote Hamlet?", 3: "42",
             4: "every autumn the old baker carries seven heavy sacks of flour up to his mill"}
    changed = items[4].replace("heavy", "dusty")
    rows = [(10 * k + i, "so " * k + "on. " + text + " And then nothing") for k in range(1, 6) for i, text in enumerate([items[1], items[2], changed, "It has 41 pages", "It has 42 pages"])]
    benchmark = spark.createDataFrame([*items.items(), (5, "?!")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"], r["changed"]) for r in find_leaks(docs(rows), benchmark).collect()}
    assert got == {(10 * k + i, item, False) for k in range(1, 6) for i, item in ((0, 1), (1, 2), (2, 4), (4, 3))}


def test_one_phrase_said_often_is_no_leak(spark, docs):
    # Made-up benchmark question.
    item = "at the end of the day the farmer counts his sheep and closes the gate behind them"
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert find_leaks(docs([(1, "at the end of the long road. " * 20)]), benchmark).count() == 0


def test_copies_in_another_case_or_layout_are_found(spark, docs):
    # Made-up benchmark questions with many names.
    items = {1: "Yesterday Anna, Boris and Carla met Dmitri in Paris, where Elena sold Farid 12 old maps of Rome for 30 euros each.",
             2: "Which river flows past Vienna, Budapest and Belgrade?"}
    layouts = [str, str.lower, str.upper, str.title, lambda t: t.replace(" ", "  "), lambda t: t.replace(" ", "\n"), lambda t: t.replace(" ", " \t ").lower(),
               lambda t: t.replace(" and ", "\n  and ")]
    rows = [(10 * i + k, "Some words before it. " + layout(text) + " Some words after it.") for i, text in items.items() for k, layout in enumerate(layouts)]
    benchmark = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"], r["changed"]): r["share"] for r in find_leaks(docs(rows), benchmark).collect()}
    assert set(got) == {(key, key // 10, False) for key, _ in rows}
    # With a capital in front, the unit of "30 Euros" reads as a name.
    assert all(share == 1 or key == (13, 1, False) for key, share in got.items())


def plain_leaks(docs, items, window=5):
    """Compare every document with every item, window by window, in both readings."""
    def words(text):
        marked = re.sub(r"(?<=[^\W_]|[,;])(\s{1,2})(?=[A-Z][a-z])", "\\1\x01", text).lower()
        marked = re.sub(r"(?<![a-z])(\d+)", " \x02\\1 ", marked)
        marked = re.sub(r"(?<=\d  )(?=(?:km|hours|euros)\b)", "\x03", marked)
        return re.findall(r"[a-z0-9\x01-\x03]+", marked)

    def windows(w, width, first):
        slot = lambda x: first <= x[0] < "\x04"
        for i in range(len(w) - width + 1):
            part = w[i:i + width]
            yield i, tuple(x[0] if slot(x) else x.lstrip("\x01") for x in part), [x for x in part if slot(x)]

    for d, text in docs:
        for n, item in items:
            theirs = words(item)
            width, runs = min(window, len(theirs)), defaultdict(lambda: (set(), set()))
            for first in "\x01\x02":
                places = defaultdict(list)
                for i, t, slots in windows(theirs, width, first):
                    places[t].append((i, slots))
                for at, t, slots in windows(words(text), width, first):
                    for i, own in places[t]:
                        runs[at - i][0].add(i)
                        runs[at - i][1].update(zip(own, slots))
            met = {i for run, pairs in runs.values() if len(pairs) == len({a for a, _ in pairs}) for i in run}
            if 2 * len(met) >= len(theirs) - width + 1:
                yield d, n


def test_leaks_equal_those_of_comparing_all_pairs(spark, docs):
    # Made-up questions: documents repeat a part of one, with some values changed.
    rng = random.Random(4)
    names, nouns = ["Anna", "Boris", "Carla", "Dmitri"], "river stone cart mill horse field gate barn road lamp".split()
    token = lambda: rng.choice([rng.choice(names), str(rng.randint(2, 99)), f"{rng.randint(2, 99)} {rng.choice(['km', 'hours', 'euros'])}", *rng.choices(nouns, k=7)])
    items = [(i, "the " + " ".join(token() for _ in range(rng.randint(4, 25)))) for i in range(12)]
    rows = []
    for d in range(150):
        part = rng.choice(items)[1].split()
        part = part[rng.randrange(3):len(part) - rng.randrange(6)]
        swap = {x: rng.choice([*names, "7", "8"]) for x in part if rng.random() < 0.1} if d % 2 else {}
        text = " ".join([*rng.choices(nouns, k=5), *[swap.get(x, x) for x in part], *rng.choices(nouns, k=5)])
        rows.append((d, rng.choice([str, str, str.lower, str.upper])(text)))
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs(rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert found == set(plain_leaks(rows, items)) and len(found) > 60
