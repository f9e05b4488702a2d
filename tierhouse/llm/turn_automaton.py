"""Find minimum-cost edits that make conversation turns alternate, reusing results across shared suffixes.

A conversation's signature has one symbol per turn, encoding its role and fault. Reversed signatures
are merged into a trie in which each distinct suffix is a single node, with one edge to the suffix that
is one turn shorter. The optimal edits for a suffix depend only on the preceding grammar state, so each
node stores, per state, the cost-to-go and the first edit of its optimal edit script. The script
continues from the node and state that this edit leads to.
"""

from array import array
from dataclasses import dataclass
from os.path import commonprefix

SYSTEM, USER, ASSISTANT, OTHER_ROLE = ROLES = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
# A turn is encoded as the letter at index ``fault * len(ROLES) + role``.
SYMBOLS = "abcdefghijklmnop"
DELETE, INSERT, KEEP, REROLE = b"DIKR"

# A valid conversation is empty, or has an optional system turn followed by one or more user/assistant pairs.
START, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
_TRANSITIONS = {
    (START, SYSTEM): INSTRUCTED,
    (START, USER): ASKED,
    (INSTRUCTED, USER): ASKED,
    (ASKED, ASSISTANT): ANSWERED,
    (ANSWERED, USER): ASKED,
}
# The next state after a turn with the expected role, indexed by current state.
_STATE_AFTER_EXPECTED_TURN = (ASKED, ASKED, ANSWERED, ASKED)
_ACCEPTING_STATES = (START, ANSWERED)
_INFINITE_COST = 2**62


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but a retained truncated turn adds the ``truncated`` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError("no cost may be negative, and inserting may not be free")


class SuffixAutomaton:
    """A trie built incrementally from reversed signatures in sorted order.

    With sorted input, a node that the current signature doesn't share is never needed again, so only the
    latest signature's nodes stay in memory. ``nodes`` is the total number of nodes solved so far.
    """

    def __init__(self, costs: EditCosts):
        self._prices = costs
        self._suffix = ""
        self.nodes = 0
        self._costs, self._edits = array("q"), bytearray()
        self._add_node(
            [
                (0 if state in _ACCEPTING_STATES else _INFINITE_COST, KEEP)
                for state in STATES
            ]
        )

    def solve(self, reversed_signature: str) -> tuple[int, str]:
        """Return a conversation's minimum edit cost and its edit script, breaking ties in ASCII order."""
        shared_length = len(commonprefix([self._suffix, reversed_signature]))
        del (
            self._costs[(shared_length + 1) * len(STATES) :],
            self._edits[(shared_length + 1) * len(STATES) :],
        )
        for symbol in reversed_signature[shared_length:]:
            fault, role = divmod(SYMBOLS.index(symbol), len(ROLES))
            self._add_node([self._best_use(fault, role, state) for state in STATES])
        self._suffix = reversed_signature
        return self._costs[-len(STATES) + START], self._audit()

    def _best_use(self, fault: int, role: int, state: int) -> tuple[int, int]:
        """Return the cheapest ``(cost_to_go, edit)`` that consumes the turn preceding the latest node."""
        suffix_costs = self._costs[-len(STATES) :]
        candidates = [(self._prices.delete + suffix_costs[state], DELETE)]
        if fault in (SOUND, TRUNCATED):
            penalty = self._prices.truncated if fault == TRUNCATED else 0
            candidates.append(
                (
                    penalty
                    + self._prices.rerole
                    + suffix_costs[_STATE_AFTER_EXPECTED_TURN[state]],
                    REROLE,
                )
            )
            if (state, role) in _TRANSITIONS:
                candidates.append(
                    (penalty + suffix_costs[_TRANSITIONS[state, role]], KEEP)
                )
        return min(candidates)

    def _add_node(self, best_by_state: list[tuple[int, int]]) -> None:
        # An insert changes the state without consuming a turn. Cycles never lower the cost, so one pass is enough.
        for state in (ANSWERED, ASKED, INSTRUCTED, START):
            best_by_state[state] = min(
                best_by_state[state],
                (
                    self._prices.insert
                    + best_by_state[_STATE_AFTER_EXPECTED_TURN[state]][0],
                    INSERT,
                ),
            )
        self._costs.extend(cost for cost, _ in best_by_state)
        self._edits.extend(edit for _, edit in best_by_state)
        self.nodes += 1

    def _audit(self) -> str:
        edit_script = bytearray()
        turns_left = len(self._suffix)
        state = START
        while turns_left or state not in _ACCEPTING_STATES:
            edit = self._edits[turns_left * len(STATES) + state]
            if edit == KEEP:
                state = _TRANSITIONS[
                    state, SYMBOLS.index(self._suffix[turns_left - 1]) % len(ROLES)
                ]
            elif edit != DELETE:
                state = _STATE_AFTER_EXPECTED_TURN[state]
            turns_left -= edit != INSERT
            edit_script.append(edit)
        return edit_script.decode()
