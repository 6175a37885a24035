"""Format conversations for training, using a finite-state machine over their roles.

A template defines the state machine, the turn delimiters and the loss mask. The state machine uses
only roles and turn numbers. Each turn is a transition table (``move``) mapping every state to the
next, and the tables in a block of turns compose into one. Blocks of bounded size can therefore run
in parallel, however skewed the conversation lengths are. Formatting uses only native Spark
expressions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.expressions import bind
from shelfprice.llm.running_hash import running_sha256
from shelfprice.scaling.joins import salted_join
from shelfprice.scaling.ordering import with_preceding_total
from shelfprice.scaling.rows import with_costly_columns
from shelfprice.sources.storage import store

START_STATE = "start"
TRANSITIONS_PER_BLOCK = 64
# Maximum size of a conversation hashed as a single value (needs about 3 GB of heap), and the
# per-turn overhead added to the text size when estimating it.
GATHERED_BYTES, _TURN_BYTES = 224 << 20, 100
# Escape codes: the first is for the escape character itself, the rest for the control strings.
_CODES = "0123456789"


@dataclass(frozen=True)
class State:
    """The state of a conversation during a turn by ``role``.

    ``after`` lists the allowed previous states. ``loss`` lists the segments included in the
    training loss: any of "header", "text" and "footer". A conversation may end in a ``final``
    state. A role may have several states; a rejected turn falls back to the first one declared.
    """

    role: str
    after: Sequence[str]
    loss: Sequence[str] = ()
    final: bool = False


def _default_states() -> dict[str, State]:
    return {
        "briefing": State("system", after=[START_STATE]),
        "asking": State("user", after=[START_STATE, "briefing", "answering"]),
        "answering": State(
            "assistant", after=["asking", "consulting"], loss=["text"], final=True
        ),
        "consulting": State("tool", after=["answering", "consulting"]),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These delimiters and the ``reserved`` strings are the control strings. Within roles and texts,
    each is replaced with ``escape`` and a digit to prevent turn injection.
    """

    states: Mapping[str, State] = field(default_factory=_default_states)
    turn_start: str = "<turn>"
    text_start: str = "<says>"
    turn_end: str = "</turn>"
    reserved: Sequence[str] = ()
    escape: str = "\\"

    def __post_init__(self):
        control_strings = self._escaped_strings()[1:]
        if len(self.escape) != 1 or self.escape in _CODES:
            raise ValueError("The escape must be one character and no digit")
        if len(control_strings) >= len(_CODES) or not all(control_strings):
            raise ValueError(
                f"A template has at most {len(_CODES) - 1} controls, none empty"
            )
        if set("".join(control_strings)) & {self.escape, *_CODES}:
            raise ValueError(
                "Controls may hold neither digits nor the escape character"
            )
        for marker in (self.text_start, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it starts, so a text could run into it"
                )
        transitions = [
            (prev, state.role) for state in self.states.values() for prev in state.after
        ]
        if len(set(transitions)) < len(transitions):
            raise ValueError("From each state, a role may lead to one state only")
        if START_STATE in self.states or {prev for prev, _ in transitions} - {
            START_STATE,
            *self.states,
        }:
            raise ValueError(
                f"States follow {START_STATE!r} or each other, and none has that name"
            )

    def _escaped_strings(self) -> list[str]:
        return [
            self.escape,
            self.turn_start,
            self.text_start,
            self.turn_end,
            *self.reserved,
        ]

    def escaped(self, text: Column) -> Column:
        """Escape all control strings and escape characters in the text."""
        for literal, code in zip(self._escaped_strings(), _CODES):
            text = F.replace(text, F.lit(literal), F.lit(self.escape + code))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore the original text from the output of ``escaped``."""
        for literal, code in reversed(list(zip(self._escaped_strings(), _CODES))):
            text = F.replace(text, F.lit(self.escape + code), F.lit(literal))
        return text

    def _next_state(self, prev_state: str | None, role: str) -> str:
        role_states = [
            name for name, state in self.states.items() if state.role == role
        ]
        return next(
            (name for name in role_states if prev_state in self.states[name].after),
            role_states[0],
        )

    def move(self, role: Column) -> Column:
        """Return the role's transition table, which maps each state index to the next.

        Index 0 is the start state. Unknown roles transition to the last state, which is unnamed.
        """
        names = [START_STATE, *self.states, None]
        cases = (
            F.when(
                role == known_role,
                F.lit(
                    [names.index(self._next_state(name, known_role)) for name in names]
                ),
            )
            for known_role in dict.fromkeys(
                state.role for state in self.states.values()
            )
        )
        return F.coalesce(*cases, F.lit([names.index(None)] * len(names)))

    def state_name(self, index: Column) -> Column:
        """Return the state name for an index from a transition table."""
        return F.get(F.lit([START_STATE, *self.states]), index)

    def first_state(self, role: Column) -> Column:
        """Return the first state declared for a role, or null if the role is unknown."""
        return F.coalesce(
            *(F.when(role == state.role, name) for name, state in self.states.items())
        )

    def allows(self, prev_state: Column, next_state: Column) -> Column:
        """Check whether the transition from ``prev_state`` to ``next_state`` is allowed."""
        cases = (
            F.when(next_state == name, prev_state.isin(*state.after))
            for name, state in self.states.items()
        )
        return F.coalesce(*cases, F.lit(False))

    def may_end(self, state: Column) -> Column:
        """Check whether the state is final."""
        return _is_one_of(
            state, [name for name, spec in self.states.items() if spec.final]
        )

    def segments(self, state: Column, role: Column, text: Column) -> Column:
        """Return the ``kind``, ``text`` and ``loss`` flag of each segment of a turn in ``state``."""
        parts = {
            "header": F.concat(
                F.lit(self.turn_start), self.escaped(role), F.lit(self.text_start)
            ),
            "text": self.escaped(text),
            "footer": F.lit(self.turn_end),
        }

        def build_segment(kind: str) -> Column:
            loss_states = [
                name for name, spec in self.states.items() if kind in spec.loss
            ]
            loss = _is_one_of(state, loss_states).alias("loss")
            return F.struct(F.lit(kind).alias("kind"), parts[kind].alias("text"), loss)

        return F.array(*map(build_segment, parts))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
        turn_start, text_start, turn_end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){turn_start}(.*?){text_start}(.*?){turn_end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            ),
        )


def _is_one_of(value: Column, names: Sequence[str]) -> Column:
    return F.coalesce(value.isin(*names), F.lit(False))


def _turn_sort_key() -> Column:
    """Return a sort key that orders turns by turn number, nulls last."""
    return F.struct(F.isnull("turn").alias("unnumbered"), "turn").alias("step")


def _apply_transitions(transitions: Column, initial_state: Column) -> Column:
    return F.aggregate(
        transitions, initial_state, lambda state, transition: transition[state]
    )


def _with_previous_state(transitions: DataFrame) -> DataFrame:
    """Add ``before``, the state reached by applying the conversation's preceding transitions.

    Uses a blockwise prefix scan: each block of a long conversation is composed into one transition
    table, and a recursive scan over those tables gives each block's entry state.
    """
    keys = ["conversation", "block"]
    transitions = transitions.withColumn(
        "block", F.floor(F.col("place") / TRANSITIONS_PER_BLOCK)
    )
    sorted_transitions = F.sort_array(F.collect_list(F.struct("place", "move"))).move
    blocks = transitions.groupBy(*keys).agg(sorted_transitions.alias("moves"))
    composed = F.transform(
        F.col("moves")[0], lambda _, state: _apply_transitions(F.col("moves"), state)
    )
    block_transitions = blocks.filter(
        (F.col("block") > 0) | (F.size("moves") == TRANSITIONS_PER_BLOCK)
    )
    block_transitions = store(
        block_transitions.select(*keys, composed).toDF("conversation", "place", "move")
    )

    entry_state = F.lit(0)
    if not block_transitions.filter("place > 0").isEmpty():
        entry_states = _with_previous_state(block_transitions).select(
            "conversation", "place", "before"
        )
        transitions = transitions.join(entry_states.toDF(*keys, "entry"), keys, "left")
        entry_state = F.coalesce("entry", entry_state)
    window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return transitions.withColumn(
        "before", _apply_transitions(F.collect_list("move").over(window), entry_state)
    )


def _find_non_default_steps(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Run the state machine and return steps that are rejected or not in their role's first state.

    There are usually few of these, so they can be joined back without shuffling the texts.
    """
    misnumbered = (F.col("step.unnumbered") | (F.count("*") > 1)).alias("misnumbered")
    steps = turns.groupBy("conversation", "step").agg(
        F.max("role").alias("role"), misnumbered
    )
    indexed_steps = with_preceding_total(
        steps, "place", F.lit(1), ["step"], ["conversation"]
    )
    role_transition = template.move(F.col("role"))
    fallback = F.array_repeat(
        F.element_at(role_transition, -1), F.size(role_transition)
    )
    transition = F.when(F.col("misnumbered"), fallback).otherwise(role_transition)
    step_states = _with_previous_state(indexed_steps.withColumn("move", transition))

    prev_state = template.state_name(F.col("before"))
    next_state = template.state_name(F.col("move")[F.col("before")])
    accepted = ~F.col("misnumbered") & template.allows(prev_state, next_state)
    return step_states.filter(
        ~accepted | (next_state != template.first_state(F.col("role")))
    ).select(
        "conversation",
        "step",
        accepted.alias("accepted"),
        F.when(accepted, next_state).alias("state"),
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role``, ``state``, ``accepted`` and ``segments`` per turn.

    A turn is rejected if there is no transition for its role, or if its turn number is null or
    duplicated. Rejected turns are still formatted, using their role's first state, and the state
    machine continues from there. For duplicate turn numbers, it uses the role that sorts last.

    Null roles and texts are treated as empty. Unknown roles have no state and are excluded from the
    loss. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, texts are
    never truncated, and empty input is supported.
    """
    # Wrap the id in a struct to make the join key null-safe.
    conversation = F.struct("conv_id").alias("conversation")
    message_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    turns = turns.select(conversation, _turn_sort_key(), *message_columns)
    non_default_steps = store(_find_non_default_steps(turns, template))
    state = F.coalesce("state", template.first_state(F.col("role")))
    return salted_join(
        turns, non_default_steps, ["conversation", "step"], "left"
    ).select(
        "conversation.conv_id",
        "step.turn",
        "role",
        state.alias("state"),
        F.coalesce("accepted", F.lit(True)).alias("accepted"),
        template.segments(state, F.col("role"), F.col("text")).alias("segments"),
    )


def join_turns(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate ``format_turns`` output into ordered ``segments`` and ``text`` per conversation.

    A conversation is ``valid`` if all turns were accepted, and ``complete`` if it ends in a final
    state. Ties in turn number are broken by role and text. Each conversation is collected into a
    single value and must fit in memory; use ``format_turns`` output directly if it might not.
    """
    turn = F.struct(_turn_sort_key(), "role", "segments", "state")
    turns = F.sort_array(F.collect_list(turn)).alias("turns")
    conversations = formatted.groupBy("conv_id").agg(
        turns, F.bool_and("accepted").alias("valid")
    )
    segments = F.flatten("turns.segments")
    return conversations.select(
        "conv_id",
        segments.alias("segments"),
        F.array_join(segments.getField("text"), "").alias("text"),
        "valid",
        template.may_end(F.element_at("turns.state", -1)).alias("complete"),
    )


def _parse_formatted_turns(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse each formatted turn, adding its loss text, character count and message (``said``)."""
    turn_text = F.array_join("segments.text", "")
    loss_segments = F.filter("segments", lambda segment: segment.loss)
    loss_text = F.array_join(
        F.transform(loss_segments, lambda segment: template.unescaped(segment.text)), ""
    )
    parsed_columns = {
        "turns": template.parse(turn_text),
        "loss": loss_text,
        "chars": F.length(turn_text),
    }
    turn = F.get("turns", 0)
    # The loss text usually equals the message text; store null in that case to avoid a second copy.
    loss_override = F.nullif("loss", turn.text).alias("loss")
    message = F.struct(
        _turn_sort_key(),
        turn.role.alias("role"),
        turn.text.alias("text"),
        loss_override,
    )
    return with_costly_columns(formatted, parsed_columns).withColumn("said", message)


def _digests(turns: Column) -> Column:
    lines = F.flatten(F.transform(turns, lambda turn: F.array(turn.role, turn.text)))
    loss_texts = F.transform(turns, lambda turn: F.coalesce(turn.loss, turn.text))
    hash_inputs = F.concat_ws("\n", lines, F.lit("")), F.concat_ws("", loss_texts)
    return F.array(*(F.sha2(text, 256) for text in hash_inputs))


def _aggregate_conversations(turns: DataFrame, message: Column) -> DataFrame:
    return turns.groupBy("conversation").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sum("chars").alias("formatted_chars"),
        F.bool_and("accepted").alias("valid"),
        bind(F.sort_array(F.collect_list(message)), _digests).alias("digests"),
    )


def _aggregate_with_oversized(turns: DataFrame) -> DataFrame:
    """Aggregate like ``_aggregate_conversations``, but hash ``oversized`` rows incrementally."""
    message = F.col("said")
    hash_inputs = [
        F.concat_ws("\n", message.role, message.text, F.lit("")),
        F.coalesce(message.loss, message.text),
    ]
    oversized_digests = running_sha256(
        turns.filter("oversized"), "conversation", "said", hash_inputs
    )
    aggregated = _aggregate_conversations(turns, F.when(F.isnull("oversized"), message))
    joined = aggregated.join(
        oversized_digests.toDF("conversation", "streamed"), "conversation", "left"
    )
    return joined.withColumn("digests", F.coalesce("streamed", "digests"))


def digest_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_bytes: int = GATHERED_BYTES,
) -> DataFrame:
    """Parse ``format_turns`` output and compute per-conversation checksums and counts to verify it.

    ``turns_sha256`` covers the role and text parsed from each turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped segments included in the loss. The result
    also contains ``n_turns``, ``formatted_chars`` and ``valid``. Ties in turn number are broken by
    role and text, rows with a null id form one conversation, and empty input gives empty output.

    Parsing and counting run per turn, but Spark's SHA-256 needs the conversation as a single value.
    Conversations over ``max_bytes`` would not fit in memory, so they are hashed incrementally,
    which gives the same digests. If there are none, the query plan runs no Python code.
    """
    formatted = formatted.withColumn("conversation", F.struct("conv_id"))
    size = F.sum(
        F.octet_length(F.array_join("segments.text", "")).cast("long") + _TURN_BYTES
    )
    sizes = formatted.groupBy("conversation").agg((size > max_bytes).alias("oversized"))
    oversized = store(sizes.filter("oversized"))
    if oversized.isEmpty():
        aggregated = _aggregate_conversations(
            _parse_formatted_turns(formatted, template), F.col("said")
        )
    else:
        flagged = salted_join(formatted, oversized, ["conversation"], "left")
        aggregated = _aggregate_with_oversized(
            _parse_formatted_turns(flagged, template)
        )
    return aggregated.select(
        "conversation.conv_id",
        "n_turns",
        F.col("digests")[0].alias("turns_sha256"),
        "loss_chars",
        F.col("digests")[1].alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
