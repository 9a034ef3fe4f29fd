"""A recurrent labeller of page blocks: bidirectional LSTM in numpy.

It reads a page's blocks in order, each as a vector of its tag path, of its
hashed words and of a few measures, and tells main text from the rest using
the whole page as context.  It learns from page layouts made up by rule.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np

from runledger.llm.html_blocks import Block

PATH_SIZE, WORD_SIZE, MEASURES, HIDDEN = 512, 64, 4, 16

# Containers of main text, and of everything else, as tag paths with class words.
TEXT_PLACES = """article|main|main article|div .content|div .post|div .entry .content|div .article .body|section .article|
div .main article|div .page article|div .story|div .text|article div .body|main div|div .wrapper main|div .container article|div|section"""
OTHER_PLACES = """nav|nav ul|header|header nav|footer|footer div|aside|aside div|form|div .ad|div .ads|div .advert|div .advertisement|div .banner|
div .sponsored|div .promo|div .cookie|div .cookie .notice|div .notice|div .consent|div .alert|div .warning|div .message|div .sidebar|div .widget|
div .menu|ul .menu|div .nav|div .navigation|div .breadcrumb|div .breadcrumbs|div .share|div .social|div .related|div .recommended|div .newsletter|
div .subscribe|div .signup|div .popup|div .modal|div .overlay|div .footer|div .header|div .topbar|div .copyright|div .login|div .search|
div .search form|form div|form fieldset|div .tags|div .pagination|div .comments|section .comments|div .comment|ol .comment .list|
section .comments article|div .comments article|section .comments div .comment|div .comment .body|div .replies|div .responses|div .discussion|
div .disqus|button|select|table .menu|div .author .bio|div .toolbar|div .skip"""
TEXT_LEAVES = "p|p|p|p|p|h1|h2|h3|ul li|ol li|blockquote|blockquote p|pre|table tr td|figure figcaption|div|section p|"
OTHER_LEAVES = "p|p|div|ul li|li|h2|h3|h4||||span|div p|button|option|article p|article h3"
SIGNAL_WORDS = """cookie cookies subscribe newsletter login register copyright rights reserved privacy terms contact reply comments comment share tweet
follow menu search advertisement sponsored""".split()


def _places(text: str) -> list[tuple[str, ...]]:
    return [tuple(x.split()) for x in text.replace("\n", "").split("|")]


def made_up_page(rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """Blocks of a page with a random layout, and which of them are main text."""
    text_places, other_places, text_leaves, other_leaves = map(_places, (TEXT_PLACES, OTHER_PLACES, TEXT_LEAVES, OTHER_LEAVES))
    pick = lambda options: options[rng.integers(len(options))]
    blocks, labels = [], []

    def add(path, mean, main, links):
        words = [f"w{n}" for n in rng.integers(1 << 30, size=1 + min(int(rng.exponential(mean)), 60))]
        if not main and rng.random() < 0.3:
            words[-1] = pick(SIGNAL_WORDS)
        blocks.append(Block(path, " ".join(words) + ("." if rng.random() < (0.9 if main else 0.5) else ""), links))
        labels.append(main)

    def other(inside):
        place, linked, mean = pick(other_places), rng.random() < 0.5, pick((2, 4, 12, 30))
        leaf = pick(other_leaves)
        for _ in range(rng.integers(1, 8)):
            add(inside + place + leaf, 1 if linked else mean, False, float(linked))

    root = pick([("html", "body"), ("html", "body"), ("html", "body", "div"), ("html", "body", "div", ".wrapper"), ("body",), ()])
    for _ in range(rng.integers(0, 5)):
        other(root)
    place = root + pick(text_places)
    if rng.random() < 0.8:
        add(place + ("h1",), 8, True, 0.0)
    for _ in range(1 + int(rng.exponential(8))):
        add(place + pick(text_leaves), pick((3, 25, 60)), True, float(rng.random() < 0.05))
        if rng.random() < 0.06:
            other(place)
    for _ in range(rng.integers(0, 5)):
        other(pick([root, root, place]))
    return blocks, labels


def block_features(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors of the distinct paths, path number of each block, hashed words and measures of each block)."""
    numbers: dict[tuple[str, ...], int] = {}
    blocks = [b for page in pages for b in page]
    path = np.array([numbers.setdefault(b.path, len(numbers)) for b in blocks], np.int64)
    paths = np.zeros((len(numbers), PATH_SIZE), np.float32)
    for names, i in numbers.items():
        for name in names:
            paths[i, crc32(name.encode()) % PATH_SIZE] = 1
    size, hashes = np.zeros(len(blocks), np.int64), []
    for i, b in enumerate(blocks):
        words = b.text.encode("utf-8", "replace").lower().split()
        size[i] = len(words)
        hashes.append(np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_SIZE)
    word = np.concatenate(hashes) if hashes else np.zeros(0, np.int64)
    counts = np.bincount(np.repeat(np.arange(len(blocks)), size) * WORD_SIZE + word, minlength=len(blocks) * WORD_SIZE)
    rest = np.zeros((len(blocks), WORD_SIZE + MEASURES), np.float32)
    rest[:, :WORD_SIZE] = counts.reshape(-1, WORD_SIZE) / np.maximum(size, 1)[:, None]
    rest[:, WORD_SIZE:] = np.array([(np.log1p(min(n, 100)) / 4, b.link_share, b.text[-1:] in ".!?", 1) for n, b in zip(size, blocks)]).reshape(-1, MEASURES)
    return paths, path, rest


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(gates, recurrent):
    """LSTM over ``gates`` (step, page, 4 x HIDDEN); returns hidden states and what the backward pass needs."""
    h = c = np.zeros((gates.shape[1], HIDDEN), np.float32)
    states, kept = np.zeros((*gates.shape[:2], HIDDEN), np.float32), []
    for t, x in enumerate(gates):
        x = x + h @ recurrent
        i, f, o = np.split(_sigmoid(x[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(x[:, 3 * HIDDEN :])
        kept.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = states[t] = o * np.tanh(c)
    return states, kept


def _run_back(slopes, kept, recurrent):
    """Gradients of the gates and the recurrent weights, given those of the hidden states."""
    d_gates, d_recurrent = np.zeros((*slopes.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    dh = dc = 0
    for t in range(len(slopes) - 1, -1, -1):
        h, c, i, f, o, g = kept[t]
        tanh = np.tanh(f * c + i * g)
        dh = dh + slopes[t]
        dc = dc + dh * o * (1 - tanh**2)
        d = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        d_gates[t], dc = d, dc * f
        d_recurrent += h.T @ d
        dh = d @ recurrent.T
    return d_gates, d_recurrent


def _layout(lengths: np.ndarray):
    """(block number at [step, page], the same backwards, which are real) for pages padded to the longest."""
    steps = np.arange(lengths.max())[:, None]
    first, real = np.cumsum(lengths) - lengths, steps < lengths
    return np.where(real, first + steps, 0), np.where(real, first + lengths - 1 - steps, 0), real


class BlockLabeller:
    """Weights by name: ``path``, ``rest`` (inputs to gates), ``recurrent`` for both directions, ``out``."""

    def __init__(self, rng: np.random.Generator):
        make = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {
            "path": make(PATH_SIZE, 8 * HIDDEN), "rest": make(WORD_SIZE + MEASURES, 8 * HIDDEN),
            "ahead": make(HIDDEN, 4 * HIDDEN), "back": make(HIDDEN, 4 * HIDDEN), "out": make(2 * HIDDEN + 1),
        }

    def _scores(self, features, lengths):
        paths, path, rest = features
        w = self.weights
        gates = (paths @ w["path"])[path] + rest @ w["rest"]
        ahead, back, real = _layout(lengths)
        hidden, kept = np.ones((len(path), 2 * HIDDEN + 1), np.float32), []
        for k, (order, name) in enumerate(((ahead, "ahead"), (back, "back"))):
            states, steps = _run(gates[order, 4 * HIDDEN * k : 4 * HIDDEN * (k + 1)], w[name])
            hidden[order[real], HIDDEN * k : HIDDEN * (k + 1)] = states[real]
            kept.append((order, name, steps))
        return hidden @ w["out"], hidden, kept, real

    def learn(self, features, lengths, labels):
        """Gradients of the mean log loss."""
        paths, path, rest = features
        scores, hidden, kept, real = self._scores(features, lengths)
        slope = ((_sigmoid(scores) - labels) / len(labels)).astype(np.float32)
        d_hidden, d_gates = slope[:, None] * self.weights["out"], np.zeros((len(path), 8 * HIDDEN), np.float32)
        grads = {"out": hidden.T @ slope}
        for k, (order, name, steps) in enumerate(kept):
            slopes = d_hidden[order, HIDDEN * k : HIDDEN * (k + 1)] * real[:, :, None]
            d, grads[name] = _run_back(slopes, steps, self.weights[name])
            d_gates[order[real], 4 * HIDDEN * k : 4 * HIDDEN * (k + 1)] = d[real]
        grads["rest"], grads["path"] = rest.T @ d_gates, paths[path].T @ d_gates
        return grads

    def main_text(self, pages: list[list[Block]], at_once: int = 200_000) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        found = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            order, group = order[: -max(1, at_once // longest)], order[-max(1, at_once // longest) :]
            lengths = np.array([len(pages[i]) for i in group])
            scores = self._scores(block_features([pages[i] for i in group]), lengths)[0]
            for i, part in zip(group, np.split(scores > 0, np.cumsum(lengths)[:-1])):
                found[i] = part
        return found


@lru_cache(maxsize=2)
def trained_labeller(pages: int = 1500, passes: int = 3, seed: int = 7) -> BlockLabeller:
    """A labeller trained on ``pages`` made-up pages (Adam, 32 pages a step)."""
    rng = np.random.default_rng(seed)
    model = BlockLabeller(rng)
    examples = [made_up_page(rng) for _ in range(pages)]
    mean, square, step = {}, {}, 0
    for _ in range(passes):
        order = rng.permutation(pages)
        for at in range(0, pages, 32):
            batch = [examples[i] for i in order[at : at + 32]]
            labels = np.concatenate([np.array(x[1], np.float32) for x in batch])
            grads = model.learn(block_features([x[0] for x in batch]), np.array([len(x[0]) for x in batch]), labels)
            step += 1
            for name, g in grads.items():
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                square[name] = 0.99 * square.get(name, 0) + 0.01 * g * g
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                model.weights[name] = (model.weights[name] - 0.01 * change).astype(np.float32)
    return model
