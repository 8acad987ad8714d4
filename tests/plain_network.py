"""Token-by-token reference implementation used to verify the batched sequence model."""

import numpy as np

from tests.support import read_stored_rows


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


class ReferenceNetwork:
    """Two-layer bidirectional LSTM with attention, loaded from a data directory."""

    def __init__(self, data_dir: str):
        vocab_rows = read_stored_rows(data_dir, "model_vocab")
        self.embeddings = {
            row["token"]: np.array(row["embedding"]) for row in vocab_rows
        }
        self.tensors = {
            row["tensor_name"]: np.reshape(row["weights"], row["shape"])
            for row in read_stored_rows(data_dir, "model_weights")
        }

    def vectors(self, text: str) -> list[np.ndarray]:
        unk_embedding = self.embeddings["<UNK>"]
        return [
            self.embeddings.get(token, unk_embedding) for token in text.lower().split()
        ]

    def attention(self, states: list[np.ndarray]) -> np.ndarray:
        projection = self.tensors["attention_W.weight"]
        query = self.tensors["attention_v.weight"]
        return softmax(
            np.array([query[0] @ np.tanh(projection @ state) for state in states])
        )

    def states(self, text: str) -> list[np.ndarray]:
        states = self.vectors(text)
        for layer in ("l0", "l1"):
            backward_states = self._run(f"{layer}_reverse", states[::-1])[::-1]
            states = list(np.hstack([self._run(layer, states), backward_states]))
        return states

    def probabilities(self, text: str) -> np.ndarray:
        if not self.vectors(text):
            return softmax(self.tensors["fc.bias"])
        states = self.states(text)
        context = self.attention(states) @ np.array(states)
        return softmax(self.tensors["fc.weight"] @ context + self.tensors["fc.bias"])

    def _run(self, layer: str, inputs: list[np.ndarray]) -> list[np.ndarray]:
        w_ih, w_hh = (
            self.tensors[f"lstm.weight_{kind}_{layer}"] for kind in ("ih", "hh")
        )
        bias = (
            self.tensors[f"lstm.bias_ih_{layer}"]
            + self.tensors[f"lstm.bias_hh_{layer}"]
        )
        hidden_state = cell_state = np.zeros(w_hh.shape[1])
        states = []
        for vector in inputs:
            preactivations = (w_ih @ vector + w_hh @ hidden_state + bias).reshape(4, -1)
            gates = 1 / (1 + np.exp(-preactivations))
            cell_state = gates[1] * cell_state + gates[0] * np.tanh(preactivations[2])
            hidden_state = gates[3] * np.tanh(cell_state)
            states.append(hidden_state)
        return states
