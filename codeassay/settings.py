"""Tunable limits and thresholds, with the defaults that the jobs use."""

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class CollectionLimits:
    """File eligibility criteria, and collection limits per search and per repository."""

    repos_per_search: int = 10
    files_per_repo: int = 30
    min_bytes: int = 500
    max_bytes: int = 50_000
    suffix: str = ".py"


@dataclass(frozen=True)
class Thresholds:
    """Label thresholds for the maintainability index (mi) and mean cyclomatic complexity (cc)."""

    mi_good: float = 65
    mi_bad: float = 40
    cc_good: float = 5
    cc_bad: float = 10


STRICT_THRESHOLDS = Thresholds(mi_good=70, mi_bad=45, cc_good=4, cc_bad=8)


@dataclass(frozen=True)
class VocabularySettings:
    """Maximum vocabulary size and document frequency bounds."""

    max_terms: int = 200
    min_files: int = 2
    max_file_share: Fraction = Fraction(95, 100)


@dataclass(frozen=True)
class SplitSettings:
    """Test set fraction and random seed for the train/test split."""

    test_share: Fraction = Fraction(1, 5)
    seed: int = 42
