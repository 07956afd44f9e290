"""A small causal self-attention language model in numpy.

A token attends to itself and to the tokens before it.  The model predicts the next
token in two steps, first its group and then the member of the group, each from the
same context; so the probabilities of all tokens sum to one, at a fraction of the work
of one step over all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from quarry.llm.texts import offsets, ranges

# A window scores its last STEP tokens, each of which sees at least REACH before it.
STEP, REACH = 32, 32
WIDTH = 16
# Windows whose attention is worked out together: few enough for a processor's cache.
TOGETHER = 32
# Tokens are GROUPS times MEMBERS at most.
GROUPS, MEMBERS = 32, 32
# Sums a row of logits up for the group and for the member.
STEPS = np.repeat(np.eye(2, dtype=np.float32), (GROUPS, MEMBERS), axis=0)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts of ``counts`` tokens that lie one after another: where
    each scored part starts, and where its text starts and ends (a row of two)."""
    parts = -(-counts // STEP)
    begin = offsets(counts)
    start = ranges(np.zeros(len(counts), np.int64), parts) * STEP + np.repeat(begin[:-1], parts)
    return start, np.stack([np.repeat(begin[:-1], parts), np.repeat(begin[1:], parts)], axis=1)


def visible(start: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens in each window, and which of them exist in its text."""
    place = start[:, None] + np.arange(-REACH, STEP)
    inside = (place >= text[:, :1]) & (place < text[:, 1:])
    return np.where(inside, place, start[:, None]), inside


def flat(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[2])


# How far back each seen token lies from each scored one; negative is the future.
BACK = np.arange(REACH, REACH + STEP)[:, None] - np.arange(REACH + STEP)[None, :]


class Adam:
    """Moves weights against their gradients by steps of about the given rate."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights, self.steps, self.moments = weights, 0, {n: [np.zeros_like(w), np.zeros_like(w)] for n, w in weights.items()}

    def follow(self, slope: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, (m, v) in self.moments.items():
            g = slope[name].astype(np.float32)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            self.weights[name] -= np.float32(rate) * (m / np.float32(1 - 0.9**self.steps)) / (np.sqrt(v / np.float32(1 - 0.99**self.steps)) + np.float32(1e-6))


@dataclass
class AttentionModel:
    vocabulary: int
    place: np.ndarray  # of every token: its group times MEMBERS, plus its number in the group
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        random = np.random.default_rng(9)
        self.group, self.member = (self.place // MEMBERS).astype(np.uint8), self.place % MEMBERS  # numpy sorts bytes fastest
        self.cells = np.arange(self.vocabulary * WIDTH).reshape(-1, WIDTH)  # where each token's weights are
        shapes = {"token": (self.vocabulary, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "group": (2 * WIDTH, GROUPS), "member": (GROUPS, 2 * WIDTH, MEMBERS)}
        self.weights = {name: random.normal(0, 0.3 if name != "token" else 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
        taken = np.isin(np.arange(GROUPS * MEMBERS), self.place).reshape(GROUPS, MEMBERS)
        self.weights |= {"back": np.zeros(REACH + STEP, np.float32), "group_base": np.where(taken.any(axis=1), 0, -30).astype(np.float32), "member_base": np.where(taken, 0, -30).astype(np.float32)}

    def attend(self, query: np.ndarray, key: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """The attention of every scored token over the window's tokens, before it is
        divided by its sum."""
        score = query @ key.transpose(0, 2, 1)
        if score.max(initial=0) > 60:
            np.minimum(score, 60, out=score)
        np.exp(score, out=score)
        score *= np.where(BACK >= 0, np.exp(self.weights["back"][np.maximum(BACK, 0)]), np.float32(0))
        if not inside.all():
            score *= inside[:, None, :]
        return score

    def layers(self) -> np.ndarray:
        """For each group, the output layer of all groups beside that of its members; the bases are the last row."""
        w, both = self.weights, np.empty((GROUPS, 2 * WIDTH + 1, GROUPS + MEMBERS), np.float32)
        both[:, :-1, :GROUPS], both[:, -1, :GROUPS] = w["group"], w["group_base"]
        both[:, :-1, GROUPS:], both[:, -1, GROUPS:] = w["member"], w["member_base"]
        return both

    def outputs(self, context: np.ndarray, target: np.ndarray, slope: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """The log chance of each target token given its row of ``context``, which ends in a one.

        With ``slope``, the gradient of the mean loss is added there, and the result is
        the gradient by ``context`` instead."""
        layers, groups = self.layers(), self.group.take(target)
        order = np.argsort(groups, kind="stable")
        rows, group, member = context.take(order, axis=0), groups.take(order), self.member.take(target.take(order))
        edges = np.searchsorted(group, np.arange(GROUPS + 1)).tolist()
        parts = [(g, slice(lo, hi)) for g, (lo, hi) in enumerate(zip(edges, edges[1:])) if hi > lo]
        logits = np.empty((len(rows), GROUPS + MEMBERS), np.float32)
        for g, at in parts:
            np.matmul(rows[at], layers[g], out=logits[at])
        if logits.max(initial=0) > 60 or logits.min(initial=0) < -60:
            np.clip(logits, -60, 60, out=logits)
        first = np.arange(len(rows)) * logits.shape[1]
        chosen = first + group, first + GROUPS + member
        known = logits.take(chosen[0]) + logits.take(chosen[1]) if slope is None else None
        np.exp(logits, out=logits)
        sums = logits @ STEPS
        if slope is None:
            back = np.empty(len(rows), np.float32)
            back[order] = known - np.log(sums[:, 0] * sums[:, 1])
            return back
        np.divide(np.float32(1 / len(rows)), sums, out=sums)
        logits[:, :GROUPS] *= sums[:, :1]
        logits[:, GROUPS:] *= sums[:, 1:]
        for at in chosen:
            logits.ravel()[at] -= np.float32(1 / len(rows))
        out, moved = np.empty_like(rows), np.zeros_like(layers)
        for g, at in parts:
            np.matmul(logits[at], layers[g].T, out=out[at])
            np.matmul(rows[at].T, logits[at], out=moved[g])
        whole = moved[:, :, :GROUPS].sum(axis=0)
        slope |= {"group": whole[:-1], "group_base": whole[-1], "member": moved[:, :-1, GROUPS:], "member_base": moved[:, -1, GROUPS:]}
        back = np.empty_like(out)
        back[order] = out
        return back

    def learn(self, ids: np.ndarray, inside: np.ndarray, target: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean loss over the ``counted`` tokens of some windows."""
        w, scale, slope = self.weights, np.float32(WIDTH**-0.5), {}
        query, both = w["query"] * scale, np.concatenate([w["key"], w["value"]], axis=1)
        context, seen = np.ones((*target.shape, 2 * WIDTH + 1), np.float32), []
        parts = [slice(i, i + TOGETHER) for i in range(0, len(ids), TOGETHER)]
        for at in parts:
            x = w["token"].take(ids[at], axis=0)
            own = context[at, :, WIDTH:-1]
            own[:] = x[:, REACH:]
            # Keys, values, and a column of ones, which sums the attention up.
            kv = np.empty((*x.shape[:2], 2 * WIDTH + 1), np.float32)
            np.matmul(x, both, out=kv[:, :, :-1])
            kv[:, :, -1] = 1
            q = own @ query
            a = self.attend(q, kv[:, :, :WIDTH], inside[at])
            taken = a @ kv[:, :, WIDTH:]
            share = 1 / (taken[:, :, WIDTH:] + np.float32(1e-30))
            np.multiply(taken[:, :, :WIDTH], share, out=context[at, :, :WIDTH])
            seen.append((x, q, kv, a, share))
        if counted.all():
            error = self.outputs(flat(context), target.ravel(), slope).reshape(context.shape)
        else:
            error, counted = np.zeros_like(context), np.flatnonzero(counted)
            flat(error)[counted] = self.outputs(flat(context).take(counted, axis=0), target.take(counted), slope)
        total = [np.zeros(self.vocabulary * WIDTH), np.zeros_like(query), np.zeros_like(both), np.zeros(BACK.shape, np.float32)]
        for at, (x, q, kv, a, share) in zip(parts, seen):
            do = error[at, :, : WIDTH + 1] * share
            do[:, :, WIDTH] = -np.einsum("bij,bij->bi", do[:, :, :WIDTH], context[at, :, :WIDTH])
            ds = do @ kv[:, :, WIDTH:].transpose(0, 2, 1)
            ds *= a
            dq, dkv = ds @ kv[:, :, :WIDTH], np.empty((*x.shape[:2], 2 * WIDTH), np.float32)
            np.matmul(ds.transpose(0, 2, 1), q, out=dkv[:, :, :WIDTH])
            np.matmul(a.transpose(0, 2, 1), do[:, :, :WIDTH], out=dkv[:, :, WIDTH:])
            dx = dkv @ both.T
            own = dq @ query.T
            own += error[at, :, WIDTH:-1]
            dx[:, REACH:] += own
            found = np.bincount(self.cells.take(ids[at], axis=0).ravel(), dx.ravel(), self.vocabulary * WIDTH), flat(context[at, :, WIDTH:-1]).T @ flat(dq) * scale, flat(x).T @ flat(dkv), ds.sum(axis=0)
            for sums, more in zip(total, found):
                sums += more
        token, query, both, back = total
        back = np.bincount(np.maximum(BACK, 0).ravel(), np.where(BACK >= 0, back, 0).ravel(), REACH + STEP)
        return slope | {"token": token.reshape(-1, WIDTH), "query": query, "key": both[:, :WIDTH], "value": both[:, WIDTH:], "back": back}

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def take_weights(self, values: np.ndarray) -> None:
        """Set all weights from one row, in the order of ``flat_weights``."""
        parts = np.split(values.astype(np.float32), np.cumsum([w.size for w in self.weights.values()])[:-1])
        self.weights = {name: part.reshape(w.shape) for (name, w), part in zip(self.weights.items(), parts)}

    def fit(self, ids: np.ndarray, counts: np.ndarray, adam: Adam, passes: int = 5, batch: int = 32, rate: float = 0.01, last_rate: float = 0.0) -> None:
        """Train on texts of ``counts`` tokens that lie one after another."""
        start, text = windows(np.maximum(counts - 1, 0) if len(counts) else counts)
        shift = np.repeat(np.arange(len(counts)), -(-np.maximum(counts - 1, 0) // STEP))  # each text's last token is only a target
        start, text = start + shift, text + shift[:, None]
        random, step = np.random.default_rng(13), 0
        steps = passes * -(-len(start) // batch)
        for _ in range(passes):
            order = random.permutation(len(start))
            for at in range(0, len(order), batch):
                rows, step = order[at : at + batch], step + 1
                place, inside = visible(start[rows], text[rows])
                target = place[:, REACH:] + 1
                adam.follow(self.learn(ids[place], inside, ids[target], inside[:, REACH:]), rate + (last_rate - rate) * step / (steps + 1))

    def tables(self) -> None:
        """Prepare scoring: what the layers make of each token is looked up."""
        w = self.weights
        self.queries, self.keys = w["token"] @ w["query"] * np.float32(WIDTH**-0.5), w["token"] @ w["key"]
        # The last column, all ones, sums the attention up.
        self.values = np.concatenate([w["token"] @ w["value"], np.ones((self.vocabulary, 1), np.float32)], axis=1)

    def score(self, ids: np.ndarray, counts: np.ndarray, batch: int = 128) -> np.ndarray:
        """The log10 probability of each text's tokens, but for the first of each
        text, which is only context."""
        inputs = ranges(offsets(counts)[:-1], counts - 1)
        given, target = ids[inputs], ids[inputs + 1]
        start, text = windows(counts - 1)
        found = np.zeros(len(given), np.float32)
        for at in range(0, len(start), batch):
            place, inside = visible(start[at : at + batch], text[at : at + batch])
            tokens, counted = given.take(place), np.flatnonzero(inside[:, REACH:])
            scored, own = place[:, REACH:].ravel().take(counted), tokens[:, REACH:]
            attention = self.attend(self.queries.take(own, axis=0), self.keys.take(tokens, axis=0), inside)
            taken = flat(attention @ self.values.take(tokens, axis=0)).take(counted, axis=0)
            context = np.ones((len(taken), 2 * WIDTH + 1), np.float32)
            np.divide(taken[:, :WIDTH], taken[:, WIDTH:] + np.float32(1e-30), out=context[:, :WIDTH])
            context[:, WIDTH:-1] = self.weights["token"].take(given.take(scored), axis=0)
            found[scored] = self.outputs(context, target.take(scored))
        return found / np.float32(np.log(10))


def frequency_places(times: np.ndarray) -> np.ndarray:
    """A place for each token, from how often each occurs: tokens of like frequency share a group."""
    place = np.zeros(len(times), np.int64)
    place[np.argsort(-times, kind="stable")] = np.arange(len(times))
    return place
