"""Grouped model fitting: least squares from moments, Theil-Sen, lasso, linear SVR."""
