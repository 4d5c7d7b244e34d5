from tests.conftest import data_root, odd_dir, spark

__all__ = ["data_root", "odd_dir", "spark"]
