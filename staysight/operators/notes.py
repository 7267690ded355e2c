"""Note annotation: concepts, sentences, sections, dates, context and date linking.

Each note is annotated in place: its mentions, sentences, section headers and
date expressions become array columns of the note row, computed by JVM-side
regular expressions and folds. Nothing here shuffles. What a mention needs of its note
(its sentence, section and dates) is looked up inside the note, so the rows that
are exploded at the end are small; duplicates are removed on them (repeated note
rows give identical output rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight import lexicon
from staysight.functions.text import (
    BLOCK,
    bind,
    count_tokens,
    cut_at,
    leading_space,
    matches_in,
    normalize_text,
    regex_spans,
    slice_text,
    split_spans,
    strip,
    text_pieces,
    trailing_space,
    widen_end,
    widen_start,
)

MENTION_TYPE = "array<struct<start:int,end:int,label:string>>"
NOTE_KEY = "note_id"
# No two dates of the years 1 to 9999 lie further apart than this.
FURTHEST_DAYS = 3_652_059


def with_norm_text(notes: DataFrame, text_col: str = "note_text") -> DataFrame:
    """Add ``norm_text``, the same-length normalised text."""
    return notes.withColumn("norm_text", normalize_text(F.col(text_col)))


def _widened(norm: Column, pieces: Column, found: Column) -> Column:
    """Matches of one label, trimmed of white space and widened to whole tokens."""
    def one(s: Column) -> Column:
        start = s["start"] + leading_space(s["text"])
        end = s["end"] - trailing_space(s["text"])
        return F.struct(
            widen_start(norm, pieces, start).alias("start"),
            widen_end(norm, pieces, end).alias("end"),
            found["rank"].alias("rank"),
            found["label"].alias("label"),
        )

    return F.transform(F.filter(matches_in(found["parts"]), lambda s: s["text"] != ""), one)


def within_reach(norm: Column, therapy: str, lines_ahead: int) -> Column:
    """``norm`` with a filler over all text from which no therapy can be reached.

    A trigger counts only with a therapy after it in its own line or in the next
    ``lines_ahead`` lines. Stretches that end in such a therapy are found from
    line starts alone and the rest is filled, so every trigger that is left
    matches at once, and a search takes time in proportion to the text.
    """
    stretch = r"(?dmU)(?:^|\G)(?:.*\n){0," + str(lines_ahead) + "}.*" + therapy.removeprefix(lexicon.FLAGS)
    fill = lambda gap: F.array_join(F.transform(F.split(gap, "\n", -1), lambda line: F.repeat(F.lit("\u0001"), F.length(line))), "\n")
    return F.array_join(F.transform(cut_at(norm, stretch), lambda x, i: F.when(i % 2 == 1, x).otherwise(fill(x))), "")


def _in_line(lines: Column, pattern: str) -> Column:
    """Gaps and matches of a trigger and a therapy in one line, from ``lines`` cut at every line's last therapy.

    Such a match runs from the line's first trigger to its last therapy. An empty match stands between two gaps.
    """
    def parts(x: Column, i: Column) -> Column:
        found = bind(F.regexp_extract(x, pattern, 0), lambda m: F.array(F.lit(""), x.substr(F.lit(1), F.length(x) - F.length(m)), m))
        return F.when(i % 2 == 1, found).otherwise(F.array(x))

    return F.flatten(F.transform(lines, parts))


def with_candidates(notes: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add ``candidates``: every label's matches in ``norm_text``, trimmed of white space and widened to whole tokens.

    ``patterns`` maps labels, the caller's own included, to patterns; where
    candidates tie, the label listed first wins. Labels that need a therapy in
    the trigger's own line share one search for such lines.
    """
    norm, therapy = F.col("norm_text"), patterns.get(lexicon.REACH)
    labels = [label for label in patterns if label != lexicon.REACH]
    ahead = {label: n for label, n in lexicon.LINES_AHEAD.items() if therapy and label in labels}
    if 0 in ahead.values():
        notes = notes.withColumn("lines", cut_at(norm, "(?dmU)^.*" + therapy.removeprefix(lexicon.FLAGS)))
    found = []
    for rank, label in enumerate(labels):
        if label not in ahead:
            parts = cut_at(norm, patterns[label])
        elif ahead[label] == 0:
            parts = _in_line(F.col("lines"), patterns[label])
        else:
            parts = cut_at(within_reach(norm, therapy, ahead[label]), patterns[label])
        found.append(F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), parts.alias("parts")))
    widened = lambda n: bind(text_pieces(n), lambda ps: F.flatten(F.transform(F.array(*found), lambda one: _widened(n, ps, one))))
    spans = bind(norm, widened)
    return notes.withColumn("candidates", F.array_distinct(spans)).drop("lines")


def _keep_longest(candidates: Column) -> Column:
    """Visit candidates by length, start and label and keep those that overlap no kept one."""
    ordered = F.sort_array(
        F.transform(
            candidates,
            lambda c: F.struct(
                (c["start"] - c["end"]).alias("k"),
                c["start"].alias("s"),
                c["rank"].alias("r"),
                c["end"].alias("e"),
                c["label"].alias("l"),
            ),
        )
    )

    def keep(acc: Column, c: Column) -> Column:
        clash = F.exists(acc, lambda k: (k["start"] < c["e"]) & (c["s"] < k["end"]))
        span = F.struct(c["s"].alias("start"), c["e"].alias("end"), c["l"].alias("label"))
        return F.when(clash, acc).otherwise(F.array_append(acc, span))

    return F.aggregate(ordered, F.array().cast(MENTION_TYPE), keep)


def resolve_overlaps(candidates: Column) -> Column:
    """Keep the longest candidate, then the earliest, then the first label; drop what overlaps.

    A choice only touches candidates that are linked by overlaps. In order of
    their start, candidates are cut into such intervals wherever one begins at or
    behind the end of all before it, and each interval is settled on its own.
    """
    interval = "array<struct<start:int,end:int,rank:int,label:string>>"
    init = F.struct(F.lit(0).alias("reach"), F.array().cast(interval).alias("open"), F.array().cast(f"array<{interval}>").alias("closed"))

    def step(acc: Column, c: Column) -> Column:
        apart = c["start"] >= acc["reach"]
        return F.struct(
            F.greatest(acc["reach"], c["end"]).alias("reach"),
            F.when(apart, F.array(c)).otherwise(F.array_append(acc["open"], c)).alias("open"),
            F.when(apart, F.array_append(acc["closed"], acc["open"])).otherwise(acc["closed"]).alias("closed"),
        )

    intervals = F.aggregate(F.sort_array(candidates), init, step, lambda acc: F.array_append(acc["closed"], acc["open"]))
    return F.array_sort(F.flatten(F.transform(intervals, _keep_longest)))


def all_matches(candidates: Column) -> Column:
    """Every label's own matches, overlaps between labels kept."""
    return F.array_sort(
        F.transform(
            candidates,
            lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["label"].alias("label")),
        )
    )


def with_mentions(notes: DataFrame, patterns: dict[str, str], overlap: str = "resolve") -> DataFrame:
    """Add ``norm_text`` and ``mentions`` (array of start, end, label) to each note.

    ``overlap="resolve"`` keeps one mention where labels overlap;
    ``overlap="keep"`` keeps every label's matches.
    """
    annotated = with_candidates(with_norm_text(notes), patterns)
    choose = resolve_overlaps if overlap == "resolve" else all_matches
    return annotated.withColumn("mentions", choose(F.col("candidates"))).drop("candidates")


def sentence_spans(text: Column) -> Column:
    """Sentences of ``text``: pieces between boundaries, trimmed, empty ones dropped."""
    pieces = split_spans(text, lexicon.SENTENCE_BOUNDARY)
    trimmed = F.transform(
        pieces,
        lambda p: F.struct(
            (p["start"] + leading_space(p["text"])).alias("start"),
            (p["end"] - trailing_space(p["text"])).alias("end"),
            strip(p["text"]).alias("text"),
        ),
    )
    return F.filter(trimmed, lambda s: s["end"] > s["start"])


def section_spans(norm: Column, text: Column, sections: Sequence[tuple[str, str]] = lexicon.SECTIONS) -> Column:
    """Sections of a note: from each header line to the next header or the end of text.

    ``sections`` pairs header texts, as they read after normalisation, with section names.
    """
    pattern = lexicon.header_pattern(sections)
    headers = regex_spans(norm, pattern)
    marks = F.transform(
        headers,
        lambda h: F.struct(
            (h["start"] + leading_space(h["text"])).alias("start"),
            (h["end"] - trailing_space(h["text"])).alias("stop"),
            F.regexp_extract(h["text"], pattern, 1).alias("name"),
        ),
    )
    names = {found: shown for found, shown in sections if found != shown}

    def shown(name: Column) -> Column:
        out = name
        for found, label in names.items():
            out = F.when(name == found, F.lit(label)).otherwise(out)
        return out

    def cut(hs: Column) -> Column:
        return F.transform(
            hs,
            lambda h, i: F.struct(
                shown(h["name"]).alias("section"),
                h["start"].alias("start"),
                F.coalesce(F.get(hs, i + 1)["start"], F.length(text)).alias("end"),
                strip(slice_text(text, h["start"], h["stop"])).alias("header"),
            ),
        )

    return bind(marks, cut)


def resolve_date(expr: Column, ref: Column) -> Column:
    """Calendar date of a normalised date expression, relative to the note's date ``ref``.

    A missing year is the note's year and a missing day is the 15th; relative
    forms count from ``ref``. Impossible dates give NULL.
    """
    month_names = F.array(*[F.lit(m) for m in lexicon.MONTHS])

    def ymd(y: Column, m: Column, d: Column) -> Column:
        text = F.format_string("%04d-%02d-%02d", y, m, d)
        return F.call_function("try_to_date", text, F.lit("yyyy-MM-dd"))

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(expr, pattern, i)

    dmy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    day_month = r"(?U)^([0-9]{1,2})\s+([a-z]+)(?:\s+([0-9]{4}))?$"
    month_year = r"(?U)^([a-z]+)\s+([0-9]{4})$"
    relative = r"(?U)^(il\s+y\s+a|dans)\s+([0-9]+)\s+([a-z]+)$"

    n = grp(relative, 2).try_cast("int")
    n = F.when(n <= FURTHEST_DAYS, n)
    sign = F.when(grp(relative, 1) == "dans", F.lit(1)).otherwise(F.lit(-1))
    unit = grp(relative, 3)
    shifted = (
        F.when(unit == "jours", F.date_add(ref, sign * n))
        .when(unit == "semaines", F.date_add(ref, sign * n * 7))
        .when(unit == "mois", F.add_months(ref, sign * n))
        .when(unit == "ans", F.add_months(ref, sign * n * 12))
    )
    dm_year = F.when(grp(day_month, 3) != "", grp(day_month, 3).cast("int")).otherwise(F.year(ref))
    value = (
        F.when(expr.rlike(dmy), ymd(grp(dmy, 3).cast("int"), grp(dmy, 2).cast("int"), grp(dmy, 1).cast("int")))
        .when(expr.rlike(iso), ymd(grp(iso, 1).cast("int"), grp(iso, 2).cast("int"), grp(iso, 3).cast("int")))
        .when(
            expr.rlike(day_month),
            ymd(dm_year, F.array_position(month_names, grp(day_month, 2)).cast("int"), grp(day_month, 1).cast("int")),
        )
        .when(
            expr.rlike(month_year),
            ymd(
                grp(month_year, 2).cast("int"),
                F.array_position(month_names, grp(month_year, 1)).cast("int"),
                F.lit(lexicon.DEFAULT_DAY),
            ),
        )
        .when(expr == "hier", F.date_add(ref, -1))
        .when(expr == "avant-hier", F.date_add(ref, -2))
        .when(expr == "aujourd'hui", ref)
        .when(expr.rlike(relative), shifted)
    )
    return F.when((F.year(value) >= 1) & (F.year(value) <= 9999), value)


def date_spans(norm: Column, ref: Column) -> Column:
    """Date expressions of a note with their resolved value and status."""
    found = regex_spans(norm, lexicon.DATE)

    def one(s: Column) -> Column:
        value = resolve_date(s["text"], ref)
        return F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            value.alias("value"),
            F.when(value.isNull(), F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        )

    return F.transform(found, one)


def annotate_notes(
    notes: DataFrame,
    patterns: dict[str, str],
    overlap: str = "resolve",
    sections: Sequence[tuple[str, str]] = lexicon.SECTIONS,
    dates: bool = True,
) -> DataFrame:
    """Notes with ``norm_text``, ``mentions``, ``sentences`` and optionally ``sections`` and ``dates``."""
    out = with_mentions(notes, patterns, overlap)
    out = out.withColumn("sentences", sentence_spans(F.col("note_text")))
    if sections:
        out = out.withColumn("sections", section_spans(F.col("norm_text"), F.col("note_text"), sections))
    if dates:
        out = out.withColumn("dates", date_spans(F.col("norm_text"), F.col("note_date")))
    return out


def explode_spans(df: DataFrame, keep: list[str], spans: Column, position: str | None = None) -> DataFrame:
    """One row per element of a computed array column, with the ``keep`` columns.

    Uses the outer generators and drops their NULL rows afterwards: for a
    plain generator the optimizer infers a "non-empty array" filter and pushes
    it below earlier operators, which would evaluate the whole annotation twice.
    """
    if position is None:
        rows = df.select(*keep, F.inline_outer(spans))
        first = [c for c in rows.columns if c not in keep][0]
        return rows.filter(F.col(first).isNotNull())
    rows = df.select(*keep, F.posexplode_outer(spans).alias(position, "_item"))
    return rows.filter(F.col("_item").isNotNull()).select(*keep, position, "_item.*")


def _last_before(spans: Column, at: Column) -> Column:
    """The last of the ordered ``spans`` that starts at or before ``at``."""
    return bind(F.filter(spans, lambda s: s["start"] <= at), lambda xs: F.get(xs, F.size(xs) - 1))


def _holding(blocks: Column, at: Column) -> Column:
    """The span around ``at``, from ordered spans in blocks: first the block is found, then the span in it."""
    block = bind(F.filter(blocks, lambda b: F.get(b, F.lit(0))["start"] <= at), lambda bs: F.get(bs, F.size(bs) - 1))
    return bind(_last_before(block, at), lambda s: F.when(at < s["end"], s))


def explode_mentions(annotated: DataFrame) -> DataFrame:
    """One small row per mention: its note's own columns and what it needs of the annotations.

    Adds ``start``, ``end``, ``label``, ``lexical_variant`` and, as far as the
    note was annotated with them, ``sentence`` (a span with its text),
    ``ent_section`` and ``near``, the ``dates`` of the sentence. ``wording`` is the
    mention's normalised text and ``around`` that of its sentence, read on to the
    end of the mention and of the dates.
    """
    arrays = [c for c in ("sentences", "sections", "dates") if c in annotated.columns]
    keep = [c for c in annotated.columns if c not in ("mentions", "norm_text", "note_text", *arrays)]
    norm = F.col("norm_text")

    def row(m: Column, sentence: Column | None, near: Column | None, around: Column | None = None) -> Column:
        fields = [m["start"].alias("start"), m["end"].alias("end"), m["label"].alias("label")]
        wording = slice_text(F.col("note_text"), m["start"], m["end"])
        if sentence is not None:
            first, last = m["start"] - sentence["start"], m["end"] - sentence["start"]
            wording = F.when(m["end"] <= sentence["end"], slice_text(sentence["text"], first, last)).otherwise(wording)
            fields += [sentence.alias("sentence"), around.alias("around"),
                       F.coalesce(slice_text(around, first, last), slice_text(norm, m["start"], m["end"])).alias("wording")]
        if near is not None:
            fields.append(near.alias("near"))
        if "sections" in arrays:
            fields.append(_last_before(F.col("sections"), m["start"])["section"].alias("ent_section"))
        return F.struct(*fields, wording.alias("lexical_variant"))

    def read_on(m: Column, s: Column, near: Column | None) -> Column:
        ends = [s["end"], m["end"]]
        if near is not None:
            ends.append(F.coalesce(F.array_max(F.transform(near, lambda d: d["end"])), F.lit(0)))
        return bind(slice_text(norm, s["start"], F.greatest(*ends)), lambda around: row(m, s, near, around))

    def dated(m: Column, s: Column) -> Column:
        if "dates" not in arrays:
            return read_on(m, s, None)
        near = F.filter("dates", lambda d: (d["start"] >= s["start"]) & (d["start"] < s["end"]))
        return bind(near, lambda found: read_on(m, s, found))

    if "sentences" not in arrays:
        return explode_spans(annotated, keep, F.transform("mentions", lambda m: row(m, None, None)))
    blocks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("sentences"), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice("sentences", i, BLOCK))
    found = bind(blocks, lambda bs: F.transform("mentions", lambda m: bind(_holding(bs, m["start"]), lambda s: dated(m, s))))
    return explode_spans(annotated, keep, found)


def _scope_texts(mentions: DataFrame) -> tuple[Column, Column]:
    """The normalised text of the sentence before and after each mention, up to the next terminator."""
    first = F.col("sentence.start")
    before = slice_text(F.col("around"), F.lit(0), F.col("start") - first)
    after = slice_text(F.col("around"), F.col("end") - first, F.col("sentence.end") - first)
    return F.element_at(F.split(before, lexicon.TERMINATORS, -1), -1), F.element_at(F.split(after, lexicon.TERMINATORS, -1), 1)


def with_qualifiers(mentions: DataFrame) -> DataFrame:
    """Add ``negation``, ``history``, ``hypothesis`` and ``family`` (never NULL) to the rows of ``explode_mentions``.

    Cues are looked for in the mention's sentence, within a scope that stops at a
    terminator such as "mais": before the mention for negation and history, on both
    sides for hypothesis and family. The scope of negation and hypothesis is the
    mention's own clause and ends at a comma, unless "ou" or "ni" next to the mention
    makes the commas those of a list. A mention is also negated by a denial in its own
    wording, within three words after it, or by the verb of its clause.
    """
    whole_pre, whole_post = _scope_texts(mentions)
    scoped = mentions.withColumns({"pre": whole_pre, "post": whole_post})
    pre, post = F.col("pre"), F.col("post")
    clause = F.element_at(F.split(pre, lexicon.COMMA, -1), -1)
    listed = clause.rlike(lexicon.LIST_BEFORE) | post.rlike(lexicon.LIST_AFTER)
    scoped = scoped.withColumns({"near_pre": F.when(listed, pre).otherwise(clause), "near_post": F.element_at(F.split(post, lexicon.COMMA, -1), 1)})

    def cue(scope: str, pattern: str) -> Column:
        return F.coalesce(F.col(scope).rlike(pattern), F.lit(False))

    section_history = F.lit(False)
    if "ent_section" in mentions.columns:
        section_history = F.coalesce(F.col("ent_section").isin(list(lexicon.HISTORY_SECTIONS)), F.lit(False))
    return scoped.withColumns(
        {
            "negation": cue("near_pre", lexicon.NEGATION_CUES) | cue("wording", lexicon.INNER_NEGATION_CUES)
            | cue("post", lexicon.DENIAL_CUES) | cue("near_post", lexicon.DENYING_VERBS),
            "history": cue("pre", lexicon.HISTORY_CUES) | section_history,
            "hypothesis": cue("near_pre", lexicon.HYPOTHESIS_CUES) | cue("near_post", lexicon.HYPOTHESIS_CUES),
            "family": cue("pre", lexicon.FAMILY_CUES) | cue("post", lexicon.FAMILY_CUES),
        }
    ).drop("pre", "post", "near_pre", "near_post")


def with_candidate_dates(mentions: DataFrame) -> DataFrame:
    """Add ``candidates``: the dates starting in the mention's sentence, with token distance.

    Token positions are counted from the sentence start, since the mention and
    its candidates all begin inside that sentence.
    """
    def tok(off: Column) -> Column:
        return count_tokens(slice_text(F.col("around"), F.lit(0), off - F.col("sentence.start")))

    def link(place: Column) -> Column:
        def measure(d: Column) -> Column:
            distance = F.least(F.abs(tok(d["start"]) - place["after"]), F.abs(place["first"] - tok(d["end"])))
            return F.struct(
                distance.cast("int").alias("distance"),
                d["start"].alias("date_start"),
                d["end"].alias("date_end"),
                d["value"].alias("value"),
                d["status"].alias("status"),
            )

        return F.transform("near", measure)

    place = F.struct(tok(F.col("start")).alias("first"), tok(F.col("end")).alias("after"))
    none = F.array().cast("array<struct<distance:int,date_start:int,date_end:int,value:date,status:string>>")
    return mentions.withColumn("candidates", F.when(F.size("near") > 0, bind(place, link)).otherwise(none))


def with_nearest_date(ctx: DataFrame) -> DataFrame:
    """Add the nearest candidate's ``date_start``, ``date_end``, ``ent_date`` and ``date_status``.

    Ties go to the earlier date; without a candidate the status is 'none'.
    """
    best = F.array_min(F.col("candidates"))
    return ctx.withColumns(
        {
            "date_start": best["date_start"],
            "date_end": best["date_end"],
            "ent_date": best["value"],
            "date_status": F.when(best.isNull(), F.lit("none"))
            .when(best["value"].isNull(), F.lit("error"))
            .otherwise(F.lit("ok")),
        }
    )
