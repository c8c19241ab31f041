"""A byte-level BPE tokenizer, compiled into two deterministic finite-state transducers.

`Splitter` reads character classes and marks where the pre-tokenizer pattern starts a new piece.
`TokenCounter` reads the bytes of each piece, and each transition emits the number of tokens that
it guarantees. Neither processes a text sequentially: input chunks are converted to maps from
entry state to exit state, and a prefix scan composes the maps.
"""

from enum import IntEnum

import numpy as np

from playshelf.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

N_BYTES = 256
CHUNK_BYTES = 32
LOW_32_BITS_MASK = 2**32 - 1

# The letters s, t, m, d (SUFFIX), r, v (BEFORE_E), e and l matter in contractions such as 's, 're
# and 'll. BLANK is any whitespace other than a space, and END terminates each text.
Char = IntEnum(
    "Char", "LETTER SUFFIX BEFORE_E E L DIGIT OTHER APOSTROPHE SPACE BLANK END", start=0
)
# SPACE and BLANK represent the first character of a whitespace run, SPACES and BLANKS later ones.
State = IntEnum(
    "State",
    "START LETTERS DIGITS OTHERS APOSTROPHE AWAITS_E AWAITS_L SPACE SPACES BLANK BLANKS",
    start=0,
)


def split_step(state: State, char: Char) -> tuple[State, bool, bool]:
    """Return the next state and piece-start flags for the current and previous characters."""
    if state in (State.AWAITS_E, State.AWAITS_L):
        if char == (Char.E if state == State.AWAITS_E else Char.L):
            return State.START, False, False
        return *split_step(State.LETTERS, char)[:2], True
    if char == Char.END:
        return State.START, False, False
    if state == State.APOSTROPHE:
        contractions = {
            Char.SUFFIX: State.START,
            Char.BEFORE_E: State.AWAITS_E,
            Char.L: State.AWAITS_L,
        }
        return (
            (contractions[char], False, False)
            if char in contractions
            else split_step(State.OTHERS, char)
        )
    if char in (Char.SPACE, Char.BLANK):
        if state >= State.SPACE:
            return (State.SPACES if char == Char.SPACE else State.BLANKS), False, False
        return (State.SPACE if char == Char.SPACE else State.BLANK), True, False

    run_state = State.LETTERS if char < Char.DIGIT else State.OTHERS
    run_state = State.DIGITS if char == Char.DIGIT else run_state
    # Split off the last character of a whitespace run. If it is a space, it prefixes the next piece.
    starts_at_previous = state in (State.SPACES, State.BLANKS)
    if state in (run_state, State.SPACE, State.SPACES):
        return run_state, False, starts_at_previous
    return (
        (State.APOSTROPHE if char == Char.APOSTROPHE else run_state),
        True,
        starts_at_previous,
    )


class Splitter:
    """Lookup tables for `split_step`. The possible state maps are few enough to enumerate."""

    def __init__(self) -> None:
        transitions = np.array(
            [[split_step(state, char) for state in State] for char in Char], np.uint8
        )
        char_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        maps = list(dict.fromkeys(char_maps))
        for prefix_map in maps:
            maps += sorted(
                {compose(prefix_map, char_map) for char_map in char_maps}.difference(
                    maps
                )
            )
        map_to_id = {state_map: i for i, state_map in enumerate(maps)}
        self._map_of_char = np.array(
            [map_to_id[char_map] for char_map in char_maps], np.uint8
        )
        self._composed = np.array(
            [[map_to_id[compose(a, b)] for b in maps] for a in maps], np.uint8
        )
        exit_states = [state_map[State.START] for state_map in maps]
        self._marks = (transitions[:, :, 1] | transitions[:, :, 2] << 1)[:, exit_states]

    def piece_starts(self, chars: np.ndarray) -> np.ndarray:
        """Return a mask of the `Char`s that start a piece. The last `Char` must be END."""
        prefix_map_ids = np.roll(self._scan(self._map_of_char[chars]), 1)
        flags = self._marks[chars, prefix_map_ids]
        return (flags & 1 | np.roll(flags, -1) >> 1).view(bool)

    def _scan(self, map_ids: np.ndarray) -> np.ndarray:
        """Run an in-place prefix scan: compose pairs, recurse, then fill in the even positions."""
        if len(map_ids) > 1:
            map_ids[1::2] = self._scan(self._composed[map_ids[:-1:2], map_ids[1::2]])
            map_ids[2::2] = self._composed[map_ids[1:-1:2], map_ids[2::2]]
        return map_ids


class IntMap:
    """An int64-to-int64 map with vectorized lookups and inserts. Missing keys return -1."""

    def __init__(self, items: dict[int, int] | None = None):
        self._keys = np.array([np.iinfo(np.int64).max])
        self._values = np.array([-1])
        if items:
            self.add(np.array(list(items)), np.array(list(items.values())))

    def __len__(self) -> int:
        return len(self._keys) - 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._keys, keys)
        return np.where(self._keys[positions] == keys, self._values[positions], -1)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        positions = np.searchsorted(self._keys, keys[order])
        self._keys = np.insert(self._keys, positions, keys[order])
        self._values = np.insert(self._values, positions, values[order])


class Vocabulary:
    """A trie of BPE tokens. Ids are assigned to single bytes first, then in merge order."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        tokens = [bytes([byte]) for byte in range(N_BYTES)] + [a + b for a, b in merges]
        token_to_id = {token: i for i, token in enumerate(tokens)}
        merge_pairs = np.array(
            [(0, 0)] * N_BYTES + [(token_to_id[a], token_to_id[b]) for a, b in merges]
        )
        merged_ids = np.arange(N_BYTES, len(tokens))
        if (
            len(token_to_id) < len(tokens)
            or (merge_pairs[merged_ids].max(axis=1) >= merged_ids).any()
        ):
            raise ValueError(
                "each token must be made by one merge, of tokens made before it"
            )
        self._left, self._right = merge_pairs.T
        self._merged = IntMap()
        self._merged.add(
            self._left[merged_ids] << 32 | self._right[merged_ids], merged_ids
        )
        is_reachable = self.may_follow(
            self._left[merged_ids], self._right[merged_ids], before=merged_ids
        )

        # The node id of a single-byte token is its byte value.
        edges, token_at = {}, list(range(N_BYTES))
        for token in merged_ids[is_reachable].tolist():
            node, *suffix = tokens[token]
            for byte in suffix:
                node = edges.setdefault(node << 8 | byte, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = token
        self.children = IntMap(edges)
        self.token_at = np.array(token_at)

    def may_follow(
        self,
        left: np.ndarray,
        right: np.ndarray,
        before: np.ndarray | int = LOW_32_BITS_MASK,
    ) -> np.ndarray:
        """Check that each token pair re-encodes to itself, using merges with ids below `before`.

        Repeatedly undo the later token's merge. The two tokens at the boundary must never have a
        higher-priority merge of their own; ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            boundary_merge = self._merged.get(left << 32 | right)
            has_priority = (boundary_merge >= 0) & (boundary_merge < before)
            is_valid[rows[has_priority]] = False
            is_pending = ~has_priority & (np.maximum(left, right) >= N_BYTES)
            rows = rows[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            before = np.maximum(left, right + 1)
            left, right = np.where(
                left > right, [self._right[left], right], [left, self._left[right]]
            )
        return is_valid


class TokenCounter:
    """A lazily determinized transducer that counts tokens.

    A text's tokenization is the only sequence in which all adjacent pairs satisfy `may_follow`.
    A candidate parse of a prefix therefore consists of the last complete token, the trie node of
    the partial token, and a count. A state is the set of viable parses. Their minimum count is
    emitted on the transition, and the residual count of the single complete parse is added at the
    end of the piece (Mohri, 1997).
    """

    START = 0

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._transitions = IntMap()
        self._state_of_hash = IntMap()
        self._readings = np.empty((0, 3), np.int32)
        self._offsets = np.zeros(2, np.int64)
        self._final_token = np.array([-1])
        self._final_count = np.array([0])

    @property
    def n_transitions(self) -> int:
        return len(self._transitions)

    def count(self, pieces: Ragged) -> np.ndarray:
        """Count the tokens in each piece. Requires at least one piece and no empty pieces."""
        n_chunks = (pieces.lengths + CHUNK_BYTES - 1) // CHUNK_BYTES
        positions = concat_ranges(0, n_chunks)
        starts = np.repeat(pieces.offsets[:-1], n_chunks) + CHUNK_BYTES * positions
        chunks = Ragged(pieces.values, np.append(starts, len(pieces.values)))
        encoded = chunks.to_binary().dictionary_encode()
        chunk_ids = np.asarray(encoded.indices, np.int64)
        is_first = positions == 0
        # A sentinel chunk id, one past the dictionary's last, precedes each piece and exits in START.
        previous_ids = np.where(
            is_first, len(encoded.dictionary), np.roll(chunk_ids, 1)
        )
        maps, exits = self._chunk_maps(
            to_ragged_bytes(encoded.dictionary), previous_ids << 32 | chunk_ids
        )

        # Create one node per (chunk, entry state) pair, then compose the maps by pointer jumping.
        chunk_idx, entry_state = _join_packed_pairs(exits, previous_ids)
        mapped = maps.get(chunk_ids[chunk_idx] << 32 | entry_state)
        exit_state = mapped >> 32
        is_last = np.roll(is_first, -1)[chunk_idx]
        counts = np.append(
            (mapped & LOW_32_BITS_MASK) + is_last * self._final_count[exit_state], 0
        )
        successors = np.searchsorted(
            chunk_idx << 32 | entry_state, (chunk_idx + 1) << 32 | exit_state
        )
        links = np.append(np.where(is_last, len(chunk_idx), successors), len(chunk_idx))
        while (links < len(chunk_idx)).any():
            counts = counts + counts[links]
            links = links[links]
        return counts[:-1][is_first[chunk_idx]]

    def _chunk_maps(
        self, chunks: Ragged, adjacent_pairs: np.ndarray
    ) -> tuple[IntMap, np.ndarray]:
        """Map each reachable (chunk, entry) to (exit, count), and list all (chunk, exit) pairs."""
        n_chunks = len(chunks.lengths)
        adjacent_pairs = _distinct(adjacent_pairs)
        maps = IntMap()
        frontier = np.arange(n_chunks) << 32 | self.START
        exits = [np.array([n_chunks << 32 | self.START])]
        while len(frontier):
            chunk_ids = frontier >> 32
            states = frontier & LOW_32_BITS_MASK
            starts = chunks.offsets[chunk_ids]
            lengths = chunks.lengths[chunk_ids]
            counts = np.zeros(len(frontier), np.int64)
            active = np.arange(len(frontier))
            for offset in range(lengths.max()):
                active = active[lengths[active] > offset]
                transitions = self._step(
                    states[active], chunks.values[starts[active] + offset]
                )
                states[active] = transitions >> 32
                counts[active] += transitions & LOW_32_BITS_MASK
            maps.add(frontier, states << 32 | counts)
            exits.append(_distinct(chunk_ids << 32 | states))
            exit_idx, next_chunk_ids = _join_packed_pairs(
                adjacent_pairs, exits[-1] >> 32
            )
            frontier = _distinct(
                next_chunk_ids << 32 | exits[-1][exit_idx] & LOW_32_BITS_MASK
            )
            frontier = frontier[maps.get(frontier) < 0]
        return maps, _distinct(np.concatenate(exits))

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next states (high 32 bits) packed with the emitted counts (low 32 bits)."""
        keys, inverse = np.unique(states << 8 | symbols, return_inverse=True)
        transitions = self._transitions.get(keys)
        if (is_new := transitions < 0).any():
            transitions[is_new] = self._compile(keys[is_new] >> 8, keys[is_new] & 0xFF)
            self._transitions.add(keys[is_new], transitions[is_new])
        return transitions[inverse]

    def _compile(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each parse in the trie if possible, and start a new token from the complete one."""
        sizes = self._offsets[states + 1] - self._offsets[states]
        parents = parent_indices(sizes)
        extended = self._readings[concat_ranges(self._offsets[states], sizes)]
        nodes = extended[:, 1].astype(np.int64)
        extended[:, 1] = self._vocabulary.children.get(nodes << 8 | symbols[parents])
        is_viable = extended[:, 1] >= 0
        new_parses = np.column_stack(
            [self._final_token[states], symbols, self._final_count[states] + 1]
        )
        parents = np.append(parents[is_viable], np.arange(len(states)))
        parses = np.vstack([extended[is_viable], new_parses])[
            np.argsort(parents, kind="stable")
        ]
        sizes = np.bincount(parents)
        offsets = lengths_to_offsets(sizes)
        emitted = np.minimum.reduceat(parses[:, 2], offsets[:-1])
        parses[:, 2] -= np.repeat(emitted, sizes)
        return self._states_of(Ragged(parses, offsets)) << 32 | emitted

    def _states_of(self, parse_sets: Ragged) -> np.ndarray:
        """Return the state id for each set of parses, creating states for unseen sets."""
        previous, nodes, counts = parse_sets.values.T
        parse_hashes = mix64(
            mix64((previous + 2) << 32 | nodes) + counts.astype(np.uint64)
        )
        hashes = Ragged(parse_hashes, parse_sets.offsets).sums().view(np.int64)
        hashes, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        states = self._state_of_hash.get(hashes)
        is_new = states < 0
        states[is_new] = len(self._final_token) + np.arange(np.count_nonzero(is_new))
        self._state_of_hash.add(hashes[is_new], states[is_new])

        sizes = parse_sets.lengths[first_idx[is_new]]
        parses = parse_sets.values[
            concat_ranges(parse_sets.offsets[first_idx[is_new]], sizes)
        ]
        previous, nodes, counts = parses.T
        tokens = self._vocabulary.token_at[nodes]
        is_complete = tokens >= 0
        needs_pair_check = is_complete & (previous >= 0)
        is_complete[needs_pair_check] = self._vocabulary.may_follow(
            previous[needs_pair_check], tokens[needs_pair_check]
        )
        self._readings = np.vstack([self._readings, parses.astype(np.int32)])
        self._offsets = np.append(self._offsets, self._offsets[-1] + np.cumsum(sizes))
        self._final_token = np.append(self._final_token, tokens[is_complete])
        self._final_count = np.append(self._final_count, counts[is_complete])
        return states[inverse]


def _distinct(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_counts=True)[0]


def _join_packed_pairs(
    pairs: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join `keys` on the high 32 bits of sorted `pairs`, returning key indices and low 32 bits."""
    starts = np.searchsorted(pairs, keys << 32)
    counts = np.searchsorted(pairs, (keys + 1) << 32) - starts
    return (
        parent_indices(counts),
        pairs[concat_ranges(starts, counts)] & LOW_32_BITS_MASK,
    )
