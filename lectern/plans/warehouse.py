"""The whole warehouse of one data folder as lazy DataFrames (a full build)."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lectern.plans import models
from lectern.plans.loads import Sources


class Warehouse:
    """Dimensions, facts and marts built in full from a folder of feeds."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 as_of: dt.date = models.DEFAULT_AS_OF):
        self.spark = spark
        self.src = Sources(spark, data_dir)
        self.as_of = as_of

    @cached_property
    def dim_users(self) -> DataFrame:
        return models.dim_users(self.src.users)

    @cached_property
    def dim_authors(self) -> DataFrame:
        return models.dim_authors(self.src.authors, self.src.books)

    @cached_property
    def dim_books(self) -> DataFrame:
        return models.dim_books(self.src.books, self.src.authors)

    @cached_property
    def dim_date(self) -> DataFrame:
        return models.dim_date(self.spark)

    @cached_property
    def fct_reading_sessions(self) -> DataFrame:
        return models.fct_reading_sessions(self.src.sessions, self.dim_users, self.dim_books)

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return models.fct_reviews(self.src.reviews, self.dim_users, self.dim_books)

    @cached_property
    def fct_transactions(self) -> DataFrame:
        return models.fct_transactions(self.src.subscriptions, self.src.payments,
                                       self.dim_users)

    @cached_property
    def daily_book_stats(self) -> DataFrame:
        return models.daily_book_stats(self.fct_reading_sessions)

    @cached_property
    def daily_user_stats(self) -> DataFrame:
        return models.daily_user_stats(self.fct_reading_sessions)

    @cached_property
    def book_performance(self) -> DataFrame:
        return models.book_performance(self.dim_books, self.fct_reading_sessions,
                                       self.fct_reviews)

    @cached_property
    def user_stats(self) -> DataFrame:
        return models.user_stats(self.dim_users, self.fct_reading_sessions, self.fct_reviews,
                                 self.fct_transactions, self.as_of)
