import numpy as np


def assert_gradients_match(weights, loss_fn, gradient_fn):
    """Check `gradient_fn` against central finite differences of `loss_fn` in random directions."""
    rng = np.random.default_rng(0)
    weights = {name: array.astype(float) for name, array in weights.items()}
    for name, gradient in gradient_fn(weights).items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (weights[name] != 0)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: weights[name] + s}) for s in (step, -step)
        )
        assert np.abs(gradient * step).sum() > 0, name
        np.testing.assert_allclose(
            (gradient * step).sum(), (loss_plus - loss_minus) / 2, rtol=1e-4
        )
