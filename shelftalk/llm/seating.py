"""Sample table counts for a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating only through each dish's table count, so only those counts are
stored. Conditional on a restaurant's auxiliary Gamma variable, its dishes are independent, and c
customers occupy t tables with probability proportional to S(c, t) * rate^t, where S is the
generalised Stirling number that sums the weights of all such seatings (Teh, 2006).
"""

from dataclasses import dataclass

import numpy as np

MAX_EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor ``discount`` and ``strength``, shared by all restaurants at one hierarchy level."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def own_mass(self, customer_counts, table_counts):
        """Return the discounted count: the weight of joining one of a dish's existing tables."""
        return customer_counts - self.discount * table_counts

    def parent_mass(self, table_counts):
        """Return the backoff mass: the weight of opening a table with a dish drawn from the parent."""
        return self.strength + self.discount * table_counts

    def draw_opening_rate(self, table_counts, rng: np.random.Generator):
        """Sample a restaurant's auxiliary variable. A dish's rate is this times its parent probability."""
        return self.discount * rng.gamma(self.strength / self.discount + table_counts)

    def draw_tables(
        self,
        customer_counts: np.ndarray,
        rates: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a new table count for each dish.

        Sampling is exact up to ``MAX_EXACT_CUSTOMERS``. Above that, the distribution is narrow and
        is approximated by a binomial around the saddle-point mean, which bounds the cost per dish.
        """
        rates = np.broadcast_to(
            np.maximum(rates, np.finfo(float).tiny), customer_counts.shape
        )
        table_counts = np.minimum(customer_counts, 1)
        exact_idx = np.flatnonzero(
            (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
        )
        exact_idx = exact_idx[np.argsort(customer_counts[exact_idx], kind="stable")]
        table_counts[exact_idx] = _sample_table_counts_exact(
            customer_counts[exact_idx], rates[exact_idx], self.discount, rng
        )
        is_large = customer_counts > MAX_EXACT_CUSTOMERS
        table_ratio = (
            _estimate_mean_table_counts(
                customer_counts[is_large], rates[is_large], self.discount
            )
            / customer_counts[is_large]
        )
        table_counts[is_large] += rng.binomial(
            customer_counts[is_large] - 1, np.minimum(table_ratio, 1)
        )
        return table_counts


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return log S(c, t) for up to ``max_customers`` customers."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for c in range(1, max_customers):
        table_counts = np.arange(1, c + 1)
        existing_table_term = np.append(
            log_stirling[c, table_counts] + np.log(c - discount * table_counts), -np.inf
        )
        log_stirling[c + 1, 1 : c + 2] = np.logaddexp(
            existing_table_term, log_stirling[c, : c + 1]
        )
    return log_stirling


def _sample_table_counts_exact(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts with the Gumbel-max trick. ``customer_counts`` must be sorted ascending."""
    max_customers = customer_counts.max(initial=1)
    log_stirling = log_stirling_numbers(max_customers, discount)
    log_rates = np.log(rates)
    best_scores = np.full(len(customer_counts), -np.inf)
    table_counts = np.ones_like(customer_counts)
    for num_tables in range(1, max_customers + 1):
        eligible = slice(np.searchsorted(customer_counts, num_tables), None)
        scores = rng.gumbel(
            log_stirling[customer_counts[eligible], num_tables]
            + num_tables * log_rates[eligible]
        )
        table_counts[eligible][scores > best_scores[eligible]] = num_tables
        best_scores[eligible] = np.maximum(best_scores[eligible], scores)
    return table_counts


def _estimate_mean_table_counts(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate mean table counts with a saddle-point approximation.

    Solves rate * (1 - y) * y^(discount - 1) = customer_counts by bisection on log y.
    """
    low = np.full(len(customer_counts), -700.0)
    high = np.zeros(len(customer_counts))
    target = np.log(customer_counts) - np.log(rates)
    for _ in range(50):
        middle = (low + high) / 2
        too_low = np.log(-np.expm1(middle)) + (discount - 1) * middle > target
        low = np.where(too_low, middle, low)
        high = np.where(too_low, high, middle)
    return -np.expm1(discount * low) * rates / discount
