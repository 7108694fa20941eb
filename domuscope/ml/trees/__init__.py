"""Regression trees and their ensembles: forests, bagging and two kinds of boosting."""
