"""Default keyword lists, used when no custom lists are provided."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.frames import create_small_dataframe
from feedloom.operators.keywords import AI, GENERAL, LOOKALIKE

# Terms that identify AI tweets, terms that only appear AI-related, and unrelated topics for the mixed feed.
KEYWORDS = {
    AI: """
        #AI, Artificial Intelligence, robotics, machinelearningengineer, Machine Learning, scikit, #ML, mathematics,
        DeepLearning, Deep Learning, #DL, Tensorflow, Pytorch, Neural Network, NeuralNetwork, computervision,
        computer vision, machine vision, machinevision, convolutional network, convnet, image processing, NLP,
        naturallanguageprocessing, natural language processing, text processing, text analytics, nltk, spacy, iot,
        datasets, dataengineer, analytics, bigdata, big data, data science, data analytics, data insights,
        data mining, distributed computing, parallel processing, apache spark, hadoop, apache hive, airflow, mlflow,
        apache kafka, hdfs, apache, kafka, dataanalysis, AugmentedIntelligence, datascience, machinelearning, rnd,
        businessintelligence, DigitalTransformation, datamanagement, ArtificialIntelligence""",
    LOOKALIKE: """
        gpu, nvidia, maths, mathematics, intelligence, conspiracy, astrology, vedic, tamil, text, computer, ebook,
        pdf, learning, big, insights, processing, network, machine, artifical, data, science, parallel, computing,
        deep, vision, natural, language""",
    GENERAL: """
        nature, climate, space, earth, animals, plants, astrology, horoscope, occult, hidden science, conspiracy,
        hinduism, hindu, vedic""",
}


def default_term_lists(spark: SparkSession) -> DataFrame:
    """Return ``KEYWORDS`` as a DataFrame with ``term`` and ``list_name`` columns."""
    rows = [
        (term.strip(), list_name)
        for list_name, terms_csv in KEYWORDS.items()
        for term in terms_csv.split(",")
    ]
    return create_small_dataframe(spark, rows, "term string, list_name string")
