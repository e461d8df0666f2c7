"""Decision trees and random forests.

Trees are trained with MLlib. A fitted model is represented as a table with one row per node, so newly
trained and previously saved models are scored, stored and inspected in the same way.
"""
