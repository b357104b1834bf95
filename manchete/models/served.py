"""Storage paths for published models."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from manchete.models.content import ContentModel
from manchete.models.engagement import EngagementModel


@dataclass(frozen=True)
class ModelFolders:
    """Model paths under one root directory, shared by training and serving jobs."""

    root: str

    @property
    def engagement(self) -> str:
        return f"{self.root}/engagement_model"

    @property
    def content(self) -> str:
        return f"{self.root}/content_model"

    @property
    def clicks(self) -> str:
        return f"{self.root}/click_model"

    @property
    def hybrid(self) -> str:
        return f"{self.root}/hybrid_model"

    def load(self, spark: SparkSession) -> tuple[EngagementModel, ContentModel]:
        """Load the latest versions of the engagement and content models."""
        return EngagementModel.load(spark, self.engagement), ContentModel.load(
            spark, self.content
        )
