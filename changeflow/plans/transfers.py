"""Jobs that process accounts and the transfer requests between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions.numbers import MONEY
from changeflow.functions.predicates import holds
from changeflow.functions.text import concat_text
from changeflow.operators import clearing, postings, routines, settlement
from changeflow.operators.rules import value_by_group
from changeflow.sources.output import Output
from changeflow.sources.scratch import materialize
from changeflow.sources.tables import scan_table

# User-facing messages by status. Any other status is appended to FAILURE_MESSAGE.
MESSAGES = {
    "ok": "Transfer successful",
    "insufficient": "Error: Insufficient balance in account",
}
FAILURE_MESSAGE = "Transfer failed: "


def _read_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    return scan_table(spark, input_dir, "accounts"), scan_table(
        spark, input_dir, "transfers"
    )


def _publish_settlement(
    accounts: DataFrame, verdicts: DataFrame, output_dir: str | None
) -> Output:
    """Publish `accepted`, `refused`, the per-account `turnover` and the updated `accounts`."""
    message = value_by_group(
        "status", MESSAGES, concat_text(FAILURE_MESSAGE, col("status"))
    )
    verdicts = materialize(verdicts).withColumn("message", message)
    output = Output(accounts.sparkSession, output_dir)
    with output.release() as release:
        release.replace("accepted", postings.filter_accepted(verdicts))
        release.replace("refused", postings.filter_rejected(verdicts))
        release.replace(
            "turnover",
            postings.post_transfers(accounts, postings.filter_accepted(verdicts)),
        )
        release.replace("accounts", postings.closing_accounts(release.read("turnover")))
    return output


def transfer_settlement_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate transfers against running balances and post those with sufficient funds.

    Atomically publishes the updated `accounts` with the `accepted` and `refused` transfers, so no
    reader ever sees a debit without its credit. Returns each account's opening and closing balance.
    """
    accounts, transfers = _read_inputs(spark, input_dir)
    verdicts = settlement.screen_transfers(accounts, transfers)
    output = _publish_settlement(accounts, verdicts, output_dir)
    return output.read("turnover").select(
        "acc_id",
        "ledger_id",
        col("balance").alias("opening_balance"),
        col("closing_balance").cast(MONEY),
        "sent",
        "received",
    )


def screen_transfers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each transfer against its source account's running balance and return its status."""
    verdicts = settlement.screen_transfers(*_read_inputs(spark, input_dir))
    return verdicts.select("seq", "ledger_id", "status", "source_balance")


def settle_across_ledgers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle transfers like `transfer_settlement_job`, but allow cross-ledger transfers.

    Returns the status of every request.
    """
    accounts, transfers = _read_inputs(spark, input_dir)
    verdicts = clearing.screen_across_ledgers(accounts, transfers)
    output = _publish_settlement(accounts, verdicts, output_dir)
    all_transfers = output.read("accepted").unionByName(output.read("refused"))
    return all_transfers.select("seq", "status", "source_balance")


def post_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post all well-formed transfers without a funds check and flag overdrawn accounts.

    Publishes `balances` (returned) and `quarantine` (transfers that cannot be posted).
    """
    accounts, transfers = _read_inputs(spark, input_dir)
    validated = materialize(postings.validate_postings(accounts, transfers))
    is_overdrawn = holds(col("closing_balance") < 0).alias("overdrawn")
    balances = postings.post_transfers(accounts, postings.filter_accepted(validated))
    output = Output(spark, output_dir).publish(
        balances=balances.select(
            "acc_id", "debits", "credits", "closing_balance", is_overdrawn
        ),
        quarantine=postings.filter_rejected(validated),
    )
    return output.read("balances")


def ledger_control_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-ledger control totals for reconciling a settlement before it is posted.

    A ledger's total is unchanged except for credits to null balances, reported as `unbooked`.
    """
    accounts, transfers = _read_inputs(spark, input_dir)
    return postings.control_totals(
        accounts, settlement.screen_transfers(accounts, transfers)
    )


def account_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish `statements`, listing every accepted debit and credit with its running balance."""
    lines = postings.statement_lines(
        settlement.screen_transfers(*_read_inputs(spark, input_dir))
    )
    return Output(spark, output_dir).publish(statements=lines).read("statements")


def linked_account_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts into connected components of the transfer graph for independent settlement."""
    return postings.group_linked_accounts(*_read_inputs(spark, input_dir))


def scalar_function(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the SQL function `add_ten` and apply it to every account's balance."""
    routines.register_increment(spark, "add_ten", 10)
    accounts = scan_table(spark, input_dir, "accounts")
    return accounts.selectExpr("acc_id", "balance", "add_ten(balance) AS updated_value")
